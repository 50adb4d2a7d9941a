"""DuckDB reference queries for the ``archives`` jobs that do not open archives."""

# Defines the CTE ``named``: each published file with its normalized name and extracted period, if any.
_WITH_NAMED = r"""
WITH cleaned AS (
    SELECT *, regexp_extract(rtrim(url, '/'), '[^/]*$') AS file_name,
           regexp_replace(file_name, '(?s)^(.+)\.[^.]*$', '\1') AS stem,
           lower(regexp_replace(stem, '[^\p{L}\p{N}]', '', 'g')) AS letters
    FROM site_files
), named AS (
    SELECT *, list_filter(
        [regexp_extract(letters, '\d{4}q[1-4]'), regexp_extract(letters, '\d{4}(0[1-9]|1[0-2])'),
         regexp_extract(letters, 'itemindices(\d{4})', 1)],
        lambda found: found[:4] BETWEEN '1900' AND '2100'
    )[1] AS period
    FROM cleaned
)"""

NORMALIZE_FILE_NAMES = rf"""{_WITH_NAMED}
SELECT url, file_name, coalesce(period, letters) AS normalized_name,
       CASE WHEN regexp_full_match(normalized_name, '\d\d\d\d') THEN 'yearly'
            WHEN regexp_full_match(normalized_name, '\d\d\d\d.*q.*') THEN 'quarterly'
            WHEN regexp_full_match(normalized_name, '\d\d\d\d\d\d') THEN 'monthly' ELSE 'unknown' END AS category
FROM named
"""

PUBLICATION_GAPS = f"""{_WITH_NAMED}, years AS (
    SELECT feed_id, period, make_date(period[:4]::INTEGER, unnest(range(1, 13)), 1) AS month
    FROM named WHERE content IS NOT NULL AND period IS NOT NULL
), published AS (
    SELECT DISTINCT feed_id, month FROM years
    WHERE period IN (strftime(month, '%Y'), strftime(month, '%Y%m'), strftime(month, '%Yq') || quarter(month))
), calendar AS (
    SELECT feed_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM published GROUP BY feed_id
)
SELECT c.feed_id, c.month AS missing_month, p.month AS previous_month
FROM calendar c ASOF JOIN published p ON c.feed_id = p.feed_id AND c.month >= p.month WHERE c.month > p.month
"""
