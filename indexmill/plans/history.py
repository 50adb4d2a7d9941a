"""Jobs that reconstruct the history overwritten by upserts from the raw delivered rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import history
from indexmill.operators.validation import clean_batch, get_valid_measurements
from indexmill.settings import DEFAULT_TOLERANCE
from indexmill.sources.tables import read_table


def revision_history(
    spark: SparkSession, tables_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Build the version history (SCD Type 2) of each measurement, which the index table does not retain.

    Returns one row per version, valid from its delivery until that of the next version. A value
    within ``tolerance`` of the previous delivery does not create a new version.
    """
    return history.build_version_history(
        get_valid_measurements(read_table(spark, tables_dir, "index_rows")), tolerance
    )


def indices_as_of(
    spark: SparkSession, tables_dir: str, cut_off: datetime | str = "2022-07-01"
) -> DataFrame:
    """Build a point-in-time snapshot of the index values for reproducing past analyses.

    Returns one row per measurement received before ``cut_off``, with its latest value as of that
    time and its current value.
    """
    return history.as_of(
        get_valid_measurements(read_table(spark, tables_dir, "index_rows")), cut_off
    )


def description_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the description history of each item, which the item table does not retain.

    Returns one row per item and spell (consecutive delivered months with an identical description).
    """
    return history.build_description_history(
        clean_batch(read_table(spark, tables_dir, "index_rows"), "item_desc")
    )


def item_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track products across ID changes by transitively linking IDs that ever shared a description.

    Returns one row per ID, with the smallest ID and the size of its lineage. Description matching
    ignores case and leading or trailing whitespace.
    """
    return history.build_item_lineages(read_table(spark, tables_dir, "index_rows"))


def revision_summary(
    spark: SparkSession, tables_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Summarize the frequency and size of revisions to assess the reliability of first releases.

    Returns one row per month. The means include only measurements whose latest value differs from
    the first by more than ``tolerance``.
    """
    return history.revision_sizes(
        get_valid_measurements(read_table(spark, tables_dir, "index_rows")), tolerance
    )


def delivery_timeliness(
    spark: SparkSession, tables_dir: str, grace_days: int = 14
) -> DataFrame:
    """Compute each feed's monthly delivery lag and flag late deliveries.

    Returns one row per feed and month. The lag runs from month end to the arrival of the first valid
    row. ``is_late`` is true if it exceeds the feed's median lag by more than ``grace_days``.
    """
    return history.release_lags(
        get_valid_measurements(read_table(spark, tables_dir, "index_rows")), grace_days
    )


JOBS = (
    revision_history,
    indices_as_of,
    description_history,
    item_lineage,
    revision_summary,
    delivery_timeliness,
)
