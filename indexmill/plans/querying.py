"""Jobs for running ad hoc SQL on warehouse tables and previewing their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from indexmill.plans.loading import stage_clean_batch, open_warehouse
from indexmill.settings import INDEX_STAR, STANDARD_RULES, Rule, StarLayout
from indexmill.sinks.warehouse import PREVIEW_ROWS, Warehouse

YEARLY_OVERVIEW = """
SELECT year(date) AS year,
       count(*) AS measurements,
       count(DISTINCT item_id) AS items,
       count(DISTINCT item_desc) AS descriptions,
       avg(double(item_index)) FILTER (WHERE item_index > 0 AND item_index < float('inf')) AS mean_index
FROM `{measurement_table}` JOIN `{entity_table}` USING (item_id)
GROUP BY year
"""


def query_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    query: str,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Run a SQL query with both warehouse tables registered as views under their configured names."""
    Warehouse(spark, warehouse_dir, star_layout).register_views()
    return spark.sql(query)


def preview_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    limit: int = PREVIEW_ROWS,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Return up to ``limit`` rows from each warehouse table.

    ``table_name`` identifies each row's source table; the other table's columns are null.
    """
    previews = Warehouse(spark, warehouse_dir, star_layout).preview(limit)
    entities, measurements = (
        df.select(lit(name).alias("table_name"), "*") for name, df in previews.items()
    )
    return entities.unionByName(measurements, allowMissingColumns=True)


def query_warehouse_sql(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    query: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Run a SQL query on the warehouse before and after loading the incoming batch.

    Returns the union of both results, labelled by ``stage``. The default query returns the
    measurement, item and description counts and the mean valid index value for each year.
    """
    warehouse = open_warehouse(spark, tables_dir, output_dir, star_layout)
    warehouse.register_views()
    query = query or YEARLY_OVERVIEW.format_map(vars(star_layout))
    # The query binds to the current snapshot's directories when it is created, and a load never modifies them.
    before_load = spark.sql(query).selectExpr("'before' AS stage", "*")
    warehouse.load(stage_clean_batch(spark, tables_dir, rules))
    return before_load.union(spark.sql(query).selectExpr("'after' AS stage", "*"))


JOBS = (query_warehouse, preview_warehouse, query_warehouse_sql)
