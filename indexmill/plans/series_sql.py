"""DuckDB SQL equivalents of the ``series`` jobs."""

# Shared CTEs: usable (valid index values) and calendar (every month in each item's date range).
_WITH_USABLE = """
WITH usable AS (
    SELECT *, item_index::DOUBLE AS value FROM stored_indices
    WHERE day(date) = 1 AND isfinite(item_index) AND item_index > 0
), calendar AS (
    SELECT item_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM usable GROUP BY item_id
)"""

LATEST_ITEM_INDICES = f"""{_WITH_USABLE}
SELECT item_id, item_desc, count(date) AS months, min(date) AS first_date, max(date) AS last_date,
       arg_max(item_index, date) AS last_index, (max(date) = (SELECT max(date) FROM usable)) IS TRUE AS is_current
FROM stored_items LEFT JOIN usable USING (item_id) GROUP BY item_id, item_desc
"""

INFLATION_RATES = f"""{_WITH_USABLE}
SELECT u.date, u.item_id, u.item_index,
       100 * (u.value / m.value - 1) AS monthly_pct, 100 * (u.value / y.value - 1) AS annual_pct
FROM usable u
LEFT JOIN usable m ON m.item_id = u.item_id AND m.date = u.date - INTERVAL 1 MONTH
LEFT JOIN usable y ON y.item_id = u.item_id AND y.date = u.date - INTERVAL 12 MONTH
"""

UNDERLYING_INFLATION = f"""{_WITH_USABLE}, months AS (
    SELECT u.date, list_sort(list(100 * (u.value / y.value - 1))) AS rates, count(*) AS n_items
    FROM usable u JOIN usable y ON y.item_id = u.item_id AND y.date = u.date - INTERVAL 12 MONTH GROUP BY u.date
)
SELECT date, n_items, list_avg(rates[15 * n_items // 100 + 1 : n_items - 15 * n_items // 100]) AS trimmed_pct,
       list_median(rates) AS median_pct, len([rate FOR rate IN rates IF rate > 0]) / n_items AS rising_share
FROM months
"""

SEASONALLY_ADJUST_INDICES = f"""{_WITH_USABLE}, trends AS (
    SELECT u.date, u.item_id, u.value, month(u.date) AS season,
           if(count(*) = 13, sum(n.value / if(abs(date_diff('month', u.date, n.date)) = 6, 24, 12)), NULL) AS trend
    FROM usable u JOIN usable n ON n.item_id = u.item_id AND abs(date_diff('month', u.date, n.date)) <= 6
    GROUP BY u.date, u.item_id, u.value
), medians AS (
    SELECT item_id, season, median(value / trend) AS raw FROM trends GROUP BY item_id, season HAVING count(trend) >= 3
), factors AS (
    SELECT item_id, season, raw / avg(raw) OVER (PARTITION BY item_id) AS seasonal_factor FROM medians
    QUALIFY count(*) OVER (PARTITION BY item_id) = 12
)
SELECT date, item_id, trend, seasonal_factor, value / seasonal_factor AS adjusted_index
FROM trends LEFT JOIN factors USING (item_id, season)
"""

REBASE_INDICES = f"""{_WITH_USABLE}, bases AS (
    SELECT item_id, avg(value) AS base, count(*) AS base_months FROM usable WHERE year(date) = 2018 GROUP BY item_id
)
SELECT date, item_id, 100 * value / base AS rebased_index, base_months FROM usable JOIN bases USING (item_id)
"""

PERIOD_AVERAGES = f"""{_WITH_USABLE}, periods AS (
    SELECT *, strftime(date, '%Y') AS period, 12 AS length FROM usable
    UNION ALL SELECT *, strftime(date, '%Yq') || quarter(date), 3 FROM usable
)
SELECT item_id, period, count(*) AS months, avg(value) AS mean_index,
       min(item_index) AS min_index, max(item_index) AS max_index, count(*) = length AS complete
FROM periods GROUP BY item_id, period, length
"""

CHAINED_BASKET_INDEX = f"""{_WITH_USABLE}, months AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM usable
), ratios AS (
    SELECT u.date, u.value / m.value AS ratio
    FROM usable u JOIN usable m ON m.item_id = u.item_id AND m.date = u.date - INTERVAL 1 MONTH
), links AS (
    SELECT date, count(ratio) AS matched_items, coalesce(geomean(ratio), 1) AS link
    FROM months LEFT JOIN ratios USING (date) GROUP BY date
)
SELECT *, 100 * product(link) OVER (ORDER BY date) AS chained_index FROM links
"""

TOP_MOVERS = f"""{_WITH_USABLE}, ratios AS (
    SELECT u.date, u.item_id, u.value / y.value AS annual_ratio
    FROM usable u JOIN usable y ON y.item_id = u.item_id AND y.date = u.date - INTERVAL 12 MONTH
), ranked AS (
    SELECT *, 'up' AS direction, row_number() OVER (PARTITION BY date ORDER BY annual_ratio DESC, item_id) AS place
    FROM ratios WHERE annual_ratio > 1
    UNION ALL SELECT *, 'down', row_number() OVER (PARTITION BY date ORDER BY annual_ratio, item_id)
    FROM ratios WHERE annual_ratio < 1
)
SELECT date, direction, place::INTEGER AS rank_no, item_id, item_desc, annual_ratio
FROM ranked LEFT JOIN stored_items USING (item_id) WHERE place <= 10
"""

SERIES_GAPS = f"""{_WITH_USABLE}
SELECT c.item_id, min(c.date) AS gap_start, max(c.date) AS gap_end, count(*)::INTEGER AS months,
       count(s.date) AS unusable_rows
FROM calendar c
ASOF JOIN usable earlier ON c.item_id = earlier.item_id AND c.date >= earlier.date
LEFT JOIN stored_indices s ON c.item_id = s.item_id AND c.date = s.date
WHERE c.date > earlier.date GROUP BY c.item_id, earlier.date
"""

FILL_SERIES_GAPS = f"""{_WITH_USABLE}
SELECT c.date, c.item_id, c.date > earlier.date AS filled, earlier.value AS carried_index,
       earlier.value + (later.value - earlier.value) * date_diff('month', earlier.date, c.date)
           / greatest(date_diff('month', earlier.date, later.date), 1) AS interpolated_index
FROM calendar c
ASOF JOIN usable earlier ON c.item_id = earlier.item_id AND c.date >= earlier.date
ASOF JOIN usable later ON c.item_id = later.item_id AND c.date <= later.date
"""

INDEX_OUTLIERS = f"""{_WITH_USABLE}
SELECT u.date, u.item_id, u.item_index, count(*) AS neighbours, median(n.value) AS local_median,
       u.value / local_median AS ratio
FROM usable u JOIN usable n ON n.item_id = u.item_id AND abs(date_diff('month', u.date, n.date)) BETWEEN 1 AND 3
GROUP BY u.date, u.item_id, u.item_index, u.value
HAVING neighbours >= 3 AND u.value NOT BETWEEN local_median / 2 AND local_median * 2
"""

BASKET_TURNOVER = """
WITH items AS (
    SELECT item_id, list(DISTINCT year(date)) AS years FROM stored_indices GROUP BY item_id
), members AS (
    SELECT unnest(years) AS year, years FROM items
), years AS (
    SELECT unnest(generate_series(min(year), max(year))) AS year FROM members
)
SELECT y.year::INTEGER AS year, count(m.year) AS basket_items,
       count(*) FILTER (list_contains(m.years, y.year - 1)) AS continuing,
       count(*) FILTER (list_min(m.years) = y.year) AS entering,
       basket_items - continuing - entering AS re_entering,
       (SELECT count(*) FROM members p WHERE p.year = y.year - 1 AND NOT list_contains(p.years, y.year)) AS dropped
FROM years y LEFT JOIN members m ON m.year = y.year GROUP BY y.year
"""

_MONTH_CELLS = ", ".join(
    f"first(item_index) FILTER (month(date) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

EXPORT_YEAR_MATRIX = f"""
SELECT item_id, year(date)::INTEGER AS year, item_desc, {_MONTH_CELLS}
FROM stored_indices LEFT JOIN stored_items USING (item_id) WHERE day(date) = 1 GROUP BY 1, 2, 3
"""
