"""DuckDB SQL equivalents of the ``quality`` jobs."""

from indexmill.plans.cleaning_sql import WHITE_SPACE, WITH_BATCH

_RULES = """rules(rule_no, reason) AS (VALUES
    (1, 'Missing date'), (2, 'Invalid date format'), (3, 'Invalid month'), (4, 'Missing item ID'),
    (5, 'Missing or Empty description'), (6, 'Empty description after trimming'), (7, 'Invalid index value')
)"""

PROBLEM_COUNTS = f"""{WITH_BATCH}
SELECT reason, count(*) AS n, count(*) / (SELECT count(*) FROM index_rows) AS share
FROM outcomes WHERE reason IS NOT NULL GROUP BY reason
"""

RULE_FAILURE_COUNTS = f"""
WITH {_RULES}, failures AS (
    SELECT row_id, unnest(list_filter([
        if(index_date IS NOT NULL, 0, 1),
        if(index_date BETWEEN 100000 AND 999999, 0, 2),
        if(index_date % 100 BETWEEN 1 AND 12, 0, 3),
        if(item_id IS NOT NULL, 0, 4),
        if(item_desc IS NOT NULL, 0, 5),
        if(regexp_matches(item_desc, '[^{WHITE_SPACE}]'), 0, 6),
        if(all_gm_index > 0, 0, 7)
    ], lambda n: n > 0)) AS rule_no
    FROM index_rows
), placed AS (
    SELECT *, min(rule_no) OVER (PARTITION BY row_id) AS first_no, count(*) OVER (PARTITION BY row_id) AS broken
    FROM failures
)
SELECT rule_no, reason, count(row_id) AS failing_rows,
       count(*) FILTER (first_no = rule_no) AS first_failures, count(*) FILTER (broken = 1) AS sole_failures
FROM rules LEFT JOIN placed USING (rule_no) GROUP BY ALL
"""

DUPLICATE_KEY_CONFLICTS = f"""{WITH_BATCH}
SELECT date, item_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT item_desc) AS n_descriptions, arg_min(item_index, row_id) AS kept_index,
       min(item_index) AS min_index, max(item_index) AS max_index, max_index - min_index > 0.001 AS conflicting
FROM valid GROUP BY date, item_id HAVING count(*) > 1
"""

FILE_QUALITY_SCORECARD = f"""{WITH_BATCH}, {_RULES}, commonest AS (
    SELECT source_file, reason AS top_reason FROM outcomes JOIN rules USING (reason)
    GROUP BY source_file, reason, rule_no
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, rule_no) = 1
)
SELECT source_file, count(*) AS total_rows, count(*) - count(reason) AS kept_rows, count(broken_rule) AS invalid_rows,
       count(reason) - count(broken_rule) AS duplicate_rows, invalid_rows / total_rows AS invalid_share, top_reason
FROM outcomes LEFT JOIN commonest USING (source_file) GROUP BY source_file, top_reason
"""

RECOVER_QUARANTINED_ROWS = f"""{WITH_BATCH}, repairable AS (
    SELECT * EXCLUDE (item_desc) FROM checked ANTI JOIN valid USING (index_date, item_id)
    WHERE broken_rule LIKE '%description%' AND item_index > 0
)
SELECT make_date(index_date // 100, index_date % 100, 1) AS date, item_id, item_desc, item_index, row_id
FROM repairable JOIN stored_items USING (item_id)
WHERE regexp_matches(item_desc, '[^{WHITE_SPACE}]')
QUALIFY row_number() OVER (PARTITION BY index_date, item_id ORDER BY row_id) = 1
"""

ITEM_ID_VARIANTS = f"""
SELECT item_id, count(*) AS n_rows, first(item_id) OVER alike AS usual_id, first(count(*)) OVER alike AS usual_rows
FROM index_rows GROUP BY item_id
WINDOW alike AS (
    PARTITION BY regexp_replace(item_id, '^[{WHITE_SPACE}]*0*|[{WHITE_SPACE}]+$', '', 'g')
    ORDER BY count(*) DESC, item_id
)
QUALIFY item_id != usual_id
"""
