"""Read the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexmill.settings import INDEX_STAR
from indexmill.sinks.store import TableStore

SCHEMAS = {
    "feeds": "feed_id bigint, base_url string, target_url string, data_dir string",
    "site_pages": "url string, html string",
    "site_files": "url string, feed_id bigint, http_status int, content binary",
    "processed_zips": "feed_id bigint, file_name string",
    "landed_files": "path string, landed_at timestamp_ntz, content binary",
    "index_rows": (
        "row_id bigint, feed_id bigint, source_file string, received_at timestamp_ntz, "
        "index_date bigint, item_id string, item_desc string, all_gm_index double"
    ),
    "stored_items": "item_id string, item_desc string",
    "stored_indices": "date date, item_id string, item_index float",
    "shop_prices": (
        "row_id bigint, batch_no int, item_id string, date string, name string, "
        "category string, price double, quantity bigint"
    ),
    "restored_items": "row_id bigint, item_id string, item_desc string",
    "restored_indices": "row_id bigint, date date, item_id string, item_index float",
}
_WAREHOUSE_TABLES = {
    "stored_items": INDEX_STAR.entity_table,
    "stored_indices": INDEX_STAR.measurement_table,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``tables_dir`` may also be a warehouse maintained by a batch or streaming load. The ``stored_*``
    tables then resolve to its current tables, so they can be analysed in place.
    """
    if (
        name in _WAREHOUSE_TABLES
        and (store := TableStore(spark, tables_dir)).table_names()
    ):
        return store.read(store.table(_WAREHOUSE_TABLES[name])).to(
            StructType.fromDDL(SCHEMAS[name])
        )
    return _standardize_column_names(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    )


def read_documents(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table of raw pages or files, repartitioning it for decoding if needed."""
    return repartition_documents(read_table(spark, tables_dir, name))


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores by their first column, which is a unique key.

    Decoding costs far more than scanning, so the shuffle is worthwhile when there are too few input
    splits to balance the load. Larger inputs keep their existing partitioning.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() > 2 * parallelism:
        return documents
    return documents.repartition(parallelism, documents.columns[0])


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream an input table's Parquet files in micro-batches of about ``batch_bytes``."""
    # Use a glob pattern so that the path can match either a single file or a directory.
    glob_pattern = table_path(tables_dir, "{" + name + "}")
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )
    return _standardize_column_names(reader.parquet(glob_pattern))


def _standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename ``all_gm_index`` to ``item_index`` so the column name is consistent across sources."""
    return df.withColumnRenamed("all_gm_index", "item_index")
