"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is distributed over its documents as expected copy counts,
proportional to importance. The integer part is always sampled. The fractional part is the
inclusion probability of one extra copy: documents are ranked by the odds of a uniform draw
divided by the odds of that probability, and sampled in rank order. The sample size is fixed in
words, like the targets, so a source misses its target by at most half of one document.

Sampling needs only three parameters per source, so texts are never shuffled. No task sorts a
whole source: a histogram of the ranks locates the narrow bin that contains the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    ln,
    log2,
    nanvl,
    regexp_count,
    rint,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from indexmill.llm.joins import join_lookup_table
from indexmill.operators.groups import number_rows
from indexmill.runtime import stage

# Ranks are log odds, so no histogram bin of this width holds more than about 1/4000 of a source.
_RANGE_WIDTH = 1 / 1024
# Importance is quantized on a log2 scale and clamped to [2**-20, 2**20].
_STEPS_PER_DOUBLING, _MAX_DOUBLINGS = 8, 20


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for ``SourceMix``.

    ``share`` is the size of the mix relative to the corpus. ``max_copies`` caps the copies per document.

    ``importance`` is a SQL expression over the document columns and ``size`` that gives a document's
    sampling weight within its source. The default weights fragments lower than full texts.
    Null, NaN and non-positive values get the minimum importance.
    """

    share: float = 1.0
    max_copies: int = 3
    importance: str = "ln(2 + size)"
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.share >= 0 or self.max_copies < 1:
            raise ValueError(
                "share must not be negative, and max_copies must be at least 1"
            )


class SourceMix:
    """A sample of ``documents`` (doc_id, text, source) weighted by ``weights`` (source, weight).

    Sizes are word counts, split on ASCII whitespace. Each source's target is proportional to its
    weight and capped at ``max_copies`` times its size; the excess is redistributed by weight. Null is
    a separate source, and sources without a positive weight are excluded. Null and blank texts have
    size 0 and are never sampled. Draws are deterministic given the seed, id and text. Duplicate
    rows are counted separately and get the same number of copies. Empty input gives an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._settings = settings
        self._sizes = stage(self._measured("doc_id", "source"))
        self._rules = self._with_cuts(self._with_scales(self._targets(weights)))

    def allocation(self) -> DataFrame:
        """Return doc_id, size, source_size, the source's target, taken (sampled words), source and copies per row."""
        return self._with_copies(self._sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns unchanged, one row per copy."""
        with_copies = self._with_copies(self._measured("row"))
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _measured(self, *passthrough_cols: str) -> DataFrame:
        """Select the sampling inputs and ``passthrough_cols``, where ``row`` is a struct of the whole row."""
        size = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
            "bigint"
        )
        log_importance = nanvl(log2(expr(self._settings.importance)), lit(None))
        log_importance = least(
            greatest(log_importance, lit(-_MAX_DOUBLINGS)), lit(_MAX_DOUBLINGS)
        )
        draw = (
            shiftrightunsigned(xxhash64(lit(self._settings.seed), "doc_id", "text"), 12)
            + 0.5
        ) / 2.0**52
        return self._documents.withColumns({"row": struct("*"), "size": size}).select(
            *passthrough_cols,
            _source_key(),
            "size",
            F.pow(
                2.0, rint(log_importance * _STEPS_PER_DOUBLING) / _STEPS_PER_DOUBLING
            ).alias("importance"),
            draw.alias("draw"),
        )

    def _targets(self, weights: DataFrame) -> DataFrame:
        """Compute target word counts by water-filling, redistributing the excess of capped sources."""
        weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
            _source_key()
        )
        sources = self._sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources = sources.join(
            weights.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        sources = stage(sources.fillna({"weight": 0.0}))
        max_words = col("source_size") * float(self._settings.max_copies)
        level, next_level = -1.0, 0.0
        while next_level > level:
            level = next_level
            is_capped = col("weight") * level >= max_words
            sums = (
                F.sum("source_size"),
                F.sum(when(is_capped, max_words)),
                F.sum(when(~is_capped, col("weight"))),
            )
            total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
            if uncapped_weight:
                next_level = (
                    self._settings.share * total_words - (capped_words or 0)
                ) / uncapped_weight
        return sources.select(
            "source_key",
            "source_size",
            least(col("weight") * level, max_words).alias("target"),
        )

    def _with_scales(self, targets: DataFrame) -> DataFrame:
        """Add ``scale``, the expected copies per unit of importance at which a source meets its target.

        Each candidate scale assumes that exactly the documents above some importance are capped at
        ``max_copies``. No candidate overestimates and the correct assumption is exact, so the maximum is used.
        """
        histogram = (
            self._sizes.filter("size > 0")
            .groupBy("source_key", "importance")
            .agg(F.sum("size").alias("words"))
        )
        window = Window.partitionBy("source_key").orderBy("importance")
        capped_words = col("source_size") - F.sum("words").over(window)
        scale = (col("target") - self._settings.max_copies * capped_words) / expr(
            "sum(importance * words)"
        ).over(window)
        scales = targets.join(histogram, "source_key", "left").withColumn(
            "scale", scale
        )
        return stage(
            scales.groupBy(targets.columns).agg(
                coalesce(F.max("scale"), lit(0.0)).alias("scale")
            )
        )

    def _with_cuts(self, scales: DataFrame) -> DataFrame:
        """Add ``cut``, the rank cutoff below which a source's documents get one extra copy."""
        ranked = self._ranked(self._sizes, scales).filter("size > 0")
        ranked = ranked.withColumn("range", floor(col("rank") / _RANGE_WIDTH))
        bins = ranked.groupBy("source_key", "target", "range").agg(
            expr("sum(certain * size) AS certain_words"),
            expr("sum(if(rank IS NULL, 0, size)) AS words"),
        )
        source_window = Window.partitionBy("source_key")
        preceding_words = F.sum("words").over(source_window.orderBy("range")) - col(
            "words"
        )
        bins = bins.withColumn(
            "wanted",
            col("target")
            - F.sum("certain_words").over(source_window)
            - preceding_words,
        )
        cutoff_bins = bins.filter("range IS NOT NULL AND wanted > 0").groupBy(
            "source_key"
        )
        cutoff_bins = cutoff_bins.agg(
            F.max("range").alias("last_range"), F.min("wanted").alias("wanted")
        )

        near_cutoff = join_lookup_table(
            ranked, cutoff_bins, "source_key", "draw"
        ).filter("range = last_range")
        ranks = near_cutoff.groupBy("source_key", "range", "wanted", "rank").agg(
            F.sum("size").alias("words")
        )
        exceeds_target = F.sum("words").over(source_window.orderBy("rank")) - col(
            "words"
        ) / 2 > col("wanted")
        bin_end = (col("range") + 1) * _RANGE_WIDTH
        cutoffs = ranks.withColumn(
            "cut", when(exceeds_target, col("rank")).otherwise(bin_end)
        )
        return scales.join(
            cutoffs.groupBy("source_key").agg(F.min("cut").alias("cut")),
            "source_key",
            "left",
        )

    def _ranked(self, doc_stats: DataFrame, source_params: DataFrame) -> DataFrame:
        """Add ``certain`` (guaranteed copies) and the Pareto ``rank``, which is null if no extra copy is possible."""
        expected = least(
            col("scale") * col("importance"), lit(self._settings.max_copies)
        )
        columns = {
            "certain": floor(expected),
            "rank": _log_odds(col("draw")) - _log_odds(expected % 1),
        }
        return join_lookup_table(
            doc_stats, source_params, "source_key", "draw"
        ).withColumns(columns)

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        copies = expr("int(if(size = 0, 0, certain + if(rank < cut, 1, 0)))")
        return self._ranked(doc_stats, self._rules).withColumn("copies", copies)


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = (
        documents.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    weight = lit([float(value) for value in weights])[
        (col("position") - 1) % len(weights)
    ]
    return number_rows(sources, [], ["unnamed", "source"], "position").select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Hash the source to a fixed-width, non-null join key."""
    return xxhash64(isnull("source"), "source").alias("source_key")


def _log_odds(probability: Column) -> Column:
    return ln(probability / (1 - probability))
