"""DuckDB reference queries for the ``cleaning`` jobs, and the clean batch CTEs shared with other queries."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

# Defines the CTEs checked (first failed rule), valid (including duplicates), batch (deduplicated) and outcomes.
WITH_BATCH = f"""
WITH checked AS (
    SELECT * RENAME (all_gm_index AS item_index),
           CASE WHEN index_date IS NULL THEN 'Missing date'
                WHEN index_date NOT BETWEEN 100000 AND 999999 THEN 'Invalid date format'
                WHEN index_date % 100 NOT BETWEEN 1 AND 12 THEN 'Invalid month'
                WHEN item_id IS NULL THEN 'Missing item ID'
                WHEN item_desc IS NULL THEN 'Missing or Empty description'
                WHEN NOT regexp_matches(item_desc, '[^{WHITE_SPACE}]') THEN 'Empty description after trimming'
                WHEN all_gm_index IS NULL OR all_gm_index <= 0 THEN 'Invalid index value' END AS broken_rule
    FROM index_rows
), valid AS (
    SELECT *, make_date(index_date // 100, index_date % 100, 1) AS date,
           row_number() OVER (PARTITION BY index_date, item_id ORDER BY row_id) AS copy_no
    FROM checked WHERE broken_rule IS NULL
), batch AS (
    SELECT * FROM valid WHERE copy_no = 1
), outcomes AS (
    SELECT checked.*, coalesce(strftime(valid.date, '%Y-%m-%d'), checked.index_date::VARCHAR) AS date,
           coalesce(checked.broken_rule, CASE WHEN copy_no > 1 THEN 'Duplicate entries' END) AS reason
    FROM checked LEFT JOIN valid USING (row_id)
)"""

CLEAN_INDEX_ROWS = f"""{WITH_BATCH}
SELECT date, item_id, item_desc, item_index, source_file, row_id FROM outcomes WHERE reason IS NULL
"""

QUARANTINE_ROWS = f"""{WITH_BATCH}
SELECT row_id, source_file, date, item_id, item_desc, item_index, reason FROM outcomes WHERE reason IS NOT NULL
"""

VALIDATE_CUSTOM_RULES = f"""
WITH judged AS (
    SELECT row_id,
           CASE WHEN index_date IS NULL OR index_date NOT BETWEEN 199601 AND 203012 THEN 'Date out of range'
                WHEN index_date % 100 NOT BETWEEN 1 AND 12 THEN 'Invalid month'
                WHEN item_id IS NULL OR NOT regexp_full_match(item_id, '[0-9]+') THEN 'Non-numeric item ID'
                WHEN coalesce(item_desc, '') = '' THEN 'Empty description'
                WHEN regexp_matches(item_desc, '^[{WHITE_SPACE}]|[{WHITE_SPACE}]$') THEN 'Untrimmed description'
                WHEN all_gm_index IS NULL OR all_gm_index NOT BETWEEN 0 AND 1000 THEN 'Index out of range'
           END AS reason
    FROM index_rows
)
SELECT row_id, reason IS NULL AS passed, reason FROM judged
"""

DEDUPLICATE_CUSTOM_KEY = """
SELECT *, count(*) OVER (PARTITION BY name, category, date) - 1 AS duplicates
FROM shop_prices
QUALIFY row_number() OVER (PARTITION BY name, category, date ORDER BY row_id) = 1
"""
