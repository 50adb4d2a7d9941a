"""DuckDB SQL equivalents of the ``history`` jobs."""

from indexmill.plans.cleaning_sql import WHITE_SPACE, WITH_BATCH

REVISION_HISTORY = f"""{WITH_BATCH}, deliveries AS (
    SELECT date, item_id, received_at, arg_min(item_index, row_id) AS item_index FROM valid GROUP BY ALL
), starts AS (
    SELECT * FROM deliveries
    QUALIFY (abs(item_index - lag(item_index) OVER (PARTITION BY date, item_id ORDER BY received_at)) > 0.001)
            IS NOT FALSE
)
SELECT date, item_id, (row_number() OVER by_time)::INTEGER AS version_no, item_index,
       received_at AS valid_from, lead(received_at) OVER by_time AS valid_to
FROM starts WINDOW by_time AS (PARTITION BY date, item_id ORDER BY received_at)
"""

INDICES_AS_OF = f"""{WITH_BATCH}, known_now AS (
    SELECT date, item_id, first(item_index ORDER BY received_at DESC, row_id) AS index_now FROM valid GROUP BY ALL
), known_then AS (
    SELECT date, item_id, first(item_index ORDER BY received_at DESC, row_id) AS index_then,
           max(received_at) AS received_then
    FROM valid WHERE received_at < TIMESTAMP '2022-07-01' GROUP BY ALL
)
SELECT * FROM known_then JOIN known_now USING (date, item_id)
"""

DESCRIPTION_HISTORY = f"""{WITH_BATCH}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY date)
              - row_number() OVER (PARTITION BY item_id, item_desc ORDER BY date) AS island
    FROM batch
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY min(date))::INTEGER AS spell_no, item_desc,
       min(date) AS first_date, max(date) AS last_date, count(*) AS months,
       max(date) = max(max(date)) OVER (PARTITION BY item_id) AS is_current
FROM islands GROUP BY item_id, item_desc, island
"""

ITEM_LINEAGE = f"""
WITH RECURSIVE labelled AS (
    SELECT DISTINCT item_id, lower(regexp_replace(item_desc, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')) AS label
    FROM index_rows WHERE item_id != '' AND label != ''
), spokes AS (
    SELECT item_id, min(item_id) OVER (PARTITION BY label) AS hub FROM labelled
), links AS (
    SELECT item_id AS one, hub AS other FROM spokes UNION SELECT hub, item_id FROM spokes
), reached(item_id, member) AS (
    SELECT DISTINCT item_id, item_id FROM labelled
    UNION SELECT item_id, other FROM reached JOIN links ON member = one
)
SELECT item_id, min(member) AS lineage_id, count(*) AS lineage_size FROM reached GROUP BY item_id
"""

REVISION_SUMMARY = f"""{WITH_BATCH}, releases AS (
    SELECT date, first(item_index ORDER BY received_at, row_id) AS earliest,
           first(item_index ORDER BY received_at DESC, row_id) AS latest,
           if(abs(latest - earliest) > 0.001, 100 * (latest / earliest - 1), NULL) AS revision
    FROM valid WHERE isfinite(item_index) GROUP BY date, item_id
)
SELECT date, count(*) AS measurements,
       count(*) FILTER (revision > 0) AS revised_up, count(*) FILTER (revision < 0) AS revised_down,
       avg(revision) AS mean_revision_pct, avg(abs(revision)) AS mean_absolute_revision_pct
FROM releases GROUP BY date
"""

DELIVERY_TIMELINESS = f"""{WITH_BATCH}, lags AS (
    SELECT feed_id, date, min(received_at) AS first_received,
           (first_received::DATE - last_day(date))::INTEGER AS lag_days
    FROM valid GROUP BY feed_id, date
), usual AS (
    SELECT feed_id, median(lag_days) AS usual_lag_days FROM lags GROUP BY feed_id
)
SELECT *, lag_days > usual_lag_days + 14 AS is_late FROM lags JOIN usual USING (feed_id)
"""
