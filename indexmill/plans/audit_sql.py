"""DuckDB reference queries for the ``audit`` jobs."""

from indexmill.plans.cleaning_sql import WITH_BATCH

WAREHOUSE_STATS = """
SELECT (SELECT count(*) FROM stored_items) AS entity_count, count(*) AS measurement_count,
       min(date) AS min_date, max(date) AS max_date
FROM stored_indices
"""

CHANGED_INDICES = f"""{WITH_BATCH}
SELECT date, item_id, s.item_index AS stored_index, b.item_index AS new_index,
       b.item_index - s.item_index::DOUBLE AS difference, source_file
FROM batch b JOIN stored_indices s USING (date, item_id)
WHERE abs(difference) > 0.001
"""

ORPHAN_MEASUREMENTS = f"""{WITH_BATCH}
SELECT item_id, arg_max(item_desc, date) AS item_desc, count(*) AS measurements,
       min(date) AS first_date, max(date) AS last_date
FROM batch ANTI JOIN stored_items USING (item_id) GROUP BY item_id
"""

RECONCILE_WAREHOUSE = f"""{WITH_BATCH}
SELECT date,
       count(*) FILTER (b.item_id IS NULL) AS only_stored,
       count(*) FILTER (s.item_id IS NULL) AS only_delivered,
       count(*) FILTER (s.item_id = b.item_id AND s.item_index IS NULL) AS stored_null,
       count(*) FILTER (abs(s.item_index::DOUBLE - b.item_index) > 0.001) AS differing,
       count(*) FILTER (abs(s.item_index::DOUBLE - b.item_index) <= 0.001) AS agreeing
FROM batch b FULL JOIN stored_indices s USING (date, item_id) GROUP BY 1
"""

CHECK_WAREHOUSE_KEYS = """
WITH problems(problem) AS (VALUES
    ('null_key'), ('repeated_item'), ('repeated_measurement'),
    ('measurement_without_item'), ('item_without_measurement')
), faults(problem, item_id) AS (
    SELECT 'null_key', item_id FROM stored_items WHERE item_id IS NULL
    UNION ALL SELECT 'null_key', item_id FROM stored_indices WHERE item_id IS NULL OR date IS NULL
    UNION ALL SELECT 'repeated_item', item_id FROM stored_items QUALIFY row_number() OVER (PARTITION BY item_id) > 1
    UNION ALL SELECT 'repeated_measurement', item_id FROM stored_indices
              QUALIFY row_number() OVER (PARTITION BY item_id, date) > 1
    UNION ALL SELECT 'measurement_without_item', m.item_id
              FROM stored_indices m ANTI JOIN stored_items i ON m.item_id IS NOT DISTINCT FROM i.item_id
    UNION ALL SELECT 'item_without_measurement', i.item_id
              FROM stored_items i ANTI JOIN stored_indices m ON m.item_id IS NOT DISTINCT FROM i.item_id
), per_item AS (
    SELECT problem, item_id, count(*) AS n FROM faults GROUP BY ALL
)
SELECT problem, count(n) AS items, coalesce(sum(n), 0)::BIGINT AS n_rows, min(item_id) AS example_id
FROM problems LEFT JOIN per_item USING (problem) GROUP BY problem
"""
