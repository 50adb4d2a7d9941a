"""Jobs for shop prices, stored in a star schema with multiple entity and measurement columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from indexmill.operators.descriptions import predict_categories
from indexmill.operators.merge import (
    get_final_state,
    load_counts,
    filter_storable_rows,
    with_failed_column,
)
from indexmill.operators.price_indices import bilateral_indices
from indexmill.runtime import (
    OutputFolders,
    checkpoint,
    run_in_parallel,
    write_and_count,
)
from indexmill.settings import StarLayout
from indexmill.sinks.reports import save_rejected_rows
from indexmill.sinks.warehouse import Warehouse
from indexmill.sources.tables import read_table

log = logging.getLogger(__name__)

SHOP_STAR = StarLayout(
    entity_columns={"name": "string", "category": "string"},
    measurement_columns={"price": "float", "quantity": "int"},
    entity_table="products",
    measurement_table="sales",
)


def load_custom_star(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    shop_layout: StarLayout = SHOP_STAR,
) -> DataFrame:
    """Load numbered batches into two tables with configurable names, columns and types.

    Returns the measurements joined to their entities; rows that can't be stored are written to a
    report. Later batches overwrite entire rows, so only the latest row per key is needed and all
    batches are loaded in a single upsert.
    """
    valid_rows = filter_storable_rows(
        read_table(spark, tables_dir, "shop_prices"), shop_layout
    )
    entities, measurements = get_final_state(
        valid_rows, shop_layout, "batch_no", ["row_id"]
    )
    folders = OutputFolders.under(spark, output_dir)
    warehouse = Warehouse(spark, folders.warehouse, shop_layout)
    warehouse.create_tables()
    run_in_parallel(
        spark,
        lambda: warehouse.upsert(entities, measurements),
        lambda: _report_rejected_rows(
            _get_rejected_rows(spark, tables_dir, shop_layout), folders.reports
        ),
    )
    return warehouse.described_measurements()


def custom_star_deltas(
    spark: SparkSession, tables_dir: str, shop_layout: StarLayout = SHOP_STAR
) -> DataFrame:
    """Count the inserts and updates each batch would produce, without loading any data.

    Returns one row per batch. Floats are compared within the layout's tolerance and other types
    exactly; a null never counts as a change.
    """
    valid_rows = filter_storable_rows(
        read_table(spark, tables_dir, "shop_prices"), shop_layout
    )
    return load_counts(valid_rows, shop_layout, "batch_no", ["row_id"])


def check_load_types(
    spark: SparkSession, tables_dir: str, shop_layout: StarLayout = SHOP_STAR
) -> DataFrame:
    """Find rows that would fail to load because of null keys, invalid dates or numeric overflow.

    Returns each distinct rejected row with the first column that failed validation.
    """
    rejected_rows = _get_rejected_rows(spark, tables_dir, shop_layout)
    return rejected_rows.select(
        "row_id", "batch_no", "failed_column", "item_id", "date", "quantity"
    )


def weighted_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quantity-weighted price indices for each category.

    Returns one row per category and month, with Laspeyres, Paasche and Fisher indices over the items
    also sold in the previous month.
    """
    return bilateral_indices(read_table(spark, tables_dir, "shop_prices"))


def classify_new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the categories of the latest batch's new items from their names.

    Returns one row per new item with a name. The model is trained only on existing items, so its
    predictions can be used to validate or fill in ``given_category``.
    """
    sales = read_table(spark, tables_dir, "shop_prices").filter("item_id IS NOT NULL")
    items = sales.groupBy("item_id").agg(
        expr("min_by(struct(name, category), IF(name IS NULL, NULL, row_id)) AS first"),
        expr("min(batch_no) AS first_batch"),
    )
    is_new = col("first_batch") == sales.agg(F.max("batch_no")).scalar()
    items = checkpoint(
        items.filter("first IS NOT NULL").select(
            "item_id", "first.*", is_new.alias("is_new")
        )
    )
    predictions = predict_categories(
        items.filter("NOT is_new AND category IS NOT NULL"), items.filter("is_new")
    )
    new_items = items.filter("is_new").selectExpr(
        "item_id", "name", "category AS given_category"
    )
    return new_items.join(predictions, "item_id", "left")


def _get_rejected_rows(
    spark: SparkSession, tables_dir: str, shop_layout: StarLayout
) -> DataFrame:
    validated = with_failed_column(
        read_table(spark, tables_dir, "shop_prices"), shop_layout
    )
    return validated.filter("failed_column IS NOT NULL").distinct()


def _report_rejected_rows(rejected_rows: DataFrame, report_dir: str) -> None:
    rejected_rows = rejected_rows.withColumn(
        "reason", expr("'Cannot store ' || failed_column")
    ).drop("failed_column")
    rejected_rows, counts = write_and_count(rejected_rows, {"all": "true"})
    if counts["all"]:
        log.warning("Skipped %d rows that can't be stored", counts["all"])
        save_rejected_rows(rejected_rows, report_dir)


JOBS = (
    load_custom_star,
    custom_star_deltas,
    check_load_types,
    weighted_price_index,
    classify_new_items,
)
