"""Equivalent DuckDB queries for the final output of the streaming jobs in ``rows``."""

from indexmill.plans.cleaning_sql import WITH_BATCH

STREAM_INDEX_UPSERT = f"""{WITH_BATCH}, winners AS (
    SELECT date, item_id, item_index::FLOAT AS item_index, received_at FROM valid
    QUALIFY row_number() OVER (PARTITION BY date, item_id ORDER BY received_at DESC, row_id) = 1
)
SELECT * FROM winners UNION ALL SELECT *, NULL FROM stored_indices ANTI JOIN winners USING (date, item_id)
"""

BACKFILL_THEN_STREAM = f"""{WITH_BATCH}, loaded AS (
    SELECT date, item_id, item_desc, item_index::FLOAT AS item_index, 1 + (received_at >= '2021-01-01')::INT AS step
    FROM valid
    QUALIFY rank() OVER (PARTITION BY date, item_id, step ORDER BY if(step = 2, received_at, NULL) DESC, row_id) = 1
), items AS (
    SELECT item_id, first(item_desc ORDER BY step DESC, date DESC) AS item_desc
    FROM (SELECT * FROM loaded UNION ALL BY NAME SELECT *, 0 AS step FROM stored_items) GROUP BY item_id
), indices AS (
    SELECT date, item_id, first(item_index ORDER BY step DESC) AS item_index
    FROM (SELECT * FROM loaded UNION ALL BY NAME SELECT *, 0 AS step FROM stored_indices) GROUP BY date, item_id
)
SELECT date, item_id, item_desc, item_index FROM indices LEFT JOIN items USING (item_id)
"""

STREAM_DEDUPLICATE = f"""{WITH_BATCH}
SELECT strftime(date, '%Y-%m-%d') AS date, item_id, item_desc, item_index, row_id, received_at,
       count(*) OVER (PARTITION BY index_date, item_id) - 1 AS repeats
FROM valid QUALIFY row_number() OVER (PARTITION BY index_date, item_id ORDER BY received_at, row_id) = 1
"""

STREAM_PROBLEM_COUNTS = f"""{WITH_BATCH}
SELECT received_at::DATE AS day, coalesce(broken_rule, 'Passed') AS outcome, count(*) AS n FROM checked GROUP BY ALL
"""

STREAM_REVISION_ALERTS = f"""{WITH_BATCH}
SELECT row_id, received_at, date, item_id, s.item_index AS stored_index, v.item_index AS new_index
FROM valid v JOIN stored_indices s USING (date, item_id) WHERE abs(s.item_index::DOUBLE - v.item_index) > 0.001
"""

STREAM_NEW_ITEMS = f"""{WITH_BATCH}
SELECT item_id, item_desc, feed_id, received_at AS first_seen,
       max(received_at) OVER (PARTITION BY item_id) AS last_seen, count(*) OVER (PARTITION BY item_id) AS n_rows
FROM valid ANTI JOIN stored_items USING (item_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at, row_id) = 1
"""
