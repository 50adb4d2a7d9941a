"""A boosted-tree quality classifier whose only features are statistics of the full text."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, expr, xxhash64

from indexmill.llm.boosting import BoostingSettings, Forest, fit_forest
from indexmill.llm.text_statistics import statistics_matrix
from indexmill.llm.texts import to_list_array, map_texts

MIN_SCORE = 0.7


def is_held_out() -> Column:
    """Flag the 25% of ids held out for testing. False for a null doc_id."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a classifier on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality).

    Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of the id,
    which bounds the size of the broadcast labels and the collected features.
    Labels other than 0 and 1, conflicting labels and null ids are dropped, and duplicate rows
    count once. If no labels remain, the model accepts every document.
    """

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.orderBy(xxhash64("doc_id"), *df.columns).limit(max_training_rows)

    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    sampled_labels = sample_by_hash(
        mean_labels.filter("quality IN (0, 1)").join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    statistics = map_texts(
        "text", lambda texts: to_list_array(statistics_matrix(texts)), "array<float>"
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample_by_hash(
        examples.select("doc_id", "quality", statistics.alias("statistics")).distinct()
    ).toArrow()
    features = (
        pc.list_flatten(sample["statistics"])
        .to_numpy()
        .reshape(len(sample), -1 if len(sample) else 0)
    )
    return fit_forest(features, sample["quality"].to_numpy(), settings)


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the predicted probability that a text is high quality. Null is scored as an empty string."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probability(statistics_matrix(texts))),
        "double",
    )


def filter_by_quality_score(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged and including duplicates. Requires no shuffle."""
    return documents.filter(quality_score("text", model) >= min_score)
