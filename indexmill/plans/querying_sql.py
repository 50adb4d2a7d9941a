"""DuckDB SQL equivalents of the ``querying`` jobs."""

from indexmill.plans.loading_sql import WITH_MERGED

QUERY_WAREHOUSE_SQL = f"""{WITH_MERGED}, stages AS (
    SELECT 'before' AS stage, date, item_id, item_desc, item_index FROM stored_indices JOIN stored_items USING (item_id)
    UNION ALL SELECT 'after', date, item_id, item_desc, item_index FROM merged_indices JOIN merged_items USING (item_id)
)
SELECT stage, year(date)::INTEGER AS year, count(*) AS measurements, count(DISTINCT item_id) AS items,
       count(DISTINCT item_desc) AS descriptions,
       avg(item_index::DOUBLE) FILTER (isfinite(item_index) AND item_index > 0) AS mean_index
FROM stages GROUP BY ALL
"""
