"""Train the ``main_text`` block classifier on pages with ground-truth article text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline, make_valid_utf8

from indexmill.llm.html_blocks import Page
from indexmill.llm.main_text import WEIGHTS, BlockFeatures, extract_block_features
from indexmill.llm.texts import limit_arrow_batches
from indexmill.runtime import write_and_count

_NGRAM_SIZE = 3
_EXAMPLE_TYPE = pa.struct(
    {"evidence": pa.list_(pa.float64()), "prior": pa.float64(), "label": pa.int32()}
)


def fit_block_weights(
    pages_df: DataFrame, prior: BlockFeatures = WEIGHTS, reg_param: float = 0.001
) -> BlockFeatures:
    """Fit ``main_text`` weights on all blocks in ``pages_df`` (columns ``html`` and ``text``, the article text).

    A block is labelled as content if most of its n-grams appear in the article. Logistic regression
    fits a correction to ``prior``, with L2 regularization strength ``reg_param``. Rows containing
    nulls are ignored, empty text means the page has no article, and rows are not deduplicated.
    Returns ``prior`` unchanged unless both classes are present.
    """

    @arrow_udf("array<struct<evidence: array<double>, prior: double, label: int>>")
    def build_examples(html: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(html.to_pylist(), texts.to_pylist())
        return pa.array(
            [
                list(_build_training_examples(Page(page), text, prior))
                for page, text in pairs
            ],
            pa.list_(_EXAMPLE_TYPE),
        )

    limit_arrow_batches(pages_df.sparkSession)
    labelled_df = pages_df.select(
        [make_valid_utf8(name).alias(name) for name in ("html", "text")]
    ).dropna()
    train_df, class_counts = write_and_count(
        labelled_df.select(inline(build_examples("html", "text"))),
        {0: "label = 0", 1: "label = 1"},
    )
    if not all(class_counts.values()):
        return prior
    regression = GeneralizedLinearRegression(
        family="binomial", offsetCol="prior", regParam=reg_param
    )
    model = regression.fit(train_df.withColumn("features", array_to_vector("evidence")))
    weights = BlockFeatures(*(model.coefficients.toArray() + prior).tolist())
    return weights._replace(constant=weights.constant + model.intercept)


def _build_training_examples(
    page: Page, text: str, prior: BlockFeatures
) -> Iterator[tuple[list[float], float, int]]:
    article_ngrams = {
        ngram for n in range(1, _NGRAM_SIZE + 1) for ngram in _word_ngrams(text, n)
    }
    for block, features in zip(page.blocks, extract_block_features(page)):
        block_ngrams = _word_ngrams(block.text, _NGRAM_SIZE)
        yield list(map(float, features)), sum(map(mul, features, prior)), int(
            2 * len(block_ngrams & article_ngrams) > len(block_ngrams)
        )


def _word_ngrams(text: str, n: int) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams, or the whole text as one n-gram if it has fewer than ``n`` words."""
    words = text.split()
    return set(zip(*[words[start:] for start in range(min(n, len(words)))]))
