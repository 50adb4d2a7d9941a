"""DuckDB SQL equivalents of the ``loading`` jobs."""

from indexmill.plans.cleaning_sql import WITH_BATCH

# Extends WITH_BATCH with the merged_items and merged_indices CTEs.
WITH_MERGED = f"""{WITH_BATCH}, batch_items AS (
    SELECT item_id, arg_max(item_desc, date) AS item_desc FROM batch GROUP BY item_id
), merged_items AS (
    SELECT item_id, coalesce(b.item_desc, s.item_desc) AS item_desc, s.item_desc AS previous_desc,
           CASE WHEN s.item_id IS NULL THEN 'inserted' WHEN b.item_id IS NULL THEN 'untouched'
                WHEN s.item_desc != b.item_desc THEN 'updated' ELSE 'same' END AS action
    FROM stored_items s FULL JOIN batch_items b USING (item_id)
), merged_indices AS (
    SELECT date, item_id, coalesce(b.item_index::FLOAT, s.item_index) AS item_index,
           CASE WHEN s.item_id IS NULL THEN 'inserted' WHEN b.item_id IS NULL THEN 'untouched'
                WHEN abs(s.item_index::DOUBLE - b.item_index) > 0.001 THEN 'updated' ELSE 'same' END AS action
    FROM stored_indices s FULL JOIN batch b USING (date, item_id)
)"""

UPSERT_ITEMS = f"{WITH_MERGED} SELECT * FROM merged_items"

UPSERT_INDICES = f"{WITH_MERGED} SELECT * FROM merged_indices"

LOAD_WAREHOUSE = f"""{WITH_MERGED}
SELECT (SELECT count(*) FROM merged_items WHERE action = 'inserted') AS new_items,
       (SELECT count(*) FROM merged_items WHERE action = 'updated') AS updated_items,
       count(*) FILTER (action = 'inserted') AS new_measurements,
       count(*) FILTER (action = 'updated') AS updated_measurements,
       (SELECT count(*) FROM merged_items) AS item_count,
       count(*) AS measurement_count, min(date) AS min_date, max(date) AS max_date
FROM merged_indices
"""

REBUILD_WAREHOUSE = f"""{WITH_BATCH}
SELECT date, item_id, arg_max(item_desc, date) OVER (PARTITION BY item_id) AS item_desc,
       item_index::FLOAT AS item_index
FROM batch
"""

REPLAY_DELIVERIES = f"""{WITH_BATCH}, runs AS (
    SELECT date_trunc('month', received_at)::DATE AS run_month, count(*) AS rows_received FROM index_rows GROUP BY 1
), loaded AS (
    SELECT date_trunc('month', received_at)::DATE AS run_month, date, item_id, arg_min(item_index, row_id) AS value
    FROM valid GROUP BY ALL
), held AS (
    SELECT run_month AS since, date, item_id, value::FLOAT AS value FROM loaded
    UNION ALL SELECT DATE '0001-01-01', date, item_id, item_index FROM stored_indices
), effects AS (
    SELECT l.run_month, h.since IS NULL AS is_new, abs(h.value::DOUBLE - l.value) > 0.001 AS is_update
    FROM loaded l ASOF LEFT JOIN held h ON l.date = h.date AND l.item_id = h.item_id AND l.run_month > h.since
), counted AS (
    SELECT run_month, rows_received, count(is_new) AS rows_loaded, count(*) FILTER (is_new) AS new_measurements,
           count(*) FILTER (is_update) AS updated_measurements
    FROM runs LEFT JOIN effects USING (run_month) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM stored_indices) + sum(new_measurements) OVER (ORDER BY run_month)::BIGINT
          AS measurement_count
FROM counted
"""
