"""DuckDB SQL equivalents of the ``shop`` jobs."""

# Shared CTEs: dated (adds day), typed (adds failed_column), and entities and measurements (deduplicated per batch).
_WITH_BATCHES = r"""
WITH dated AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                            THEN try_cast(date AS DATE) END AS day
    FROM shop_prices
), typed AS (
    SELECT *, CASE WHEN item_id IS NULL THEN 'item_id'
                   WHEN day IS NULL THEN 'date'
                   WHEN isfinite(price) AND try_cast(price AS FLOAT) IS NULL THEN 'price'
                   WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity' END AS failed_column
    FROM dated
), entities AS (
    SELECT * FROM typed WHERE failed_column IS NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, item_id ORDER BY day DESC, row_id) = 1
), measurements AS (
    SELECT * FROM typed WHERE failed_column IS NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, item_id, day ORDER BY row_id) = 1
)"""

CHECK_LOAD_TYPES = f"""{_WITH_BATCHES}
SELECT row_id, batch_no, failed_column, item_id, date, quantity FROM typed WHERE failed_column IS NOT NULL
"""

LOAD_CUSTOM_STAR = f"""{_WITH_BATCHES}, final_entities AS (
    SELECT * FROM entities QUALIFY batch_no = max(batch_no) OVER (PARTITION BY item_id)
), final_measurements AS (
    SELECT * FROM measurements QUALIFY batch_no = max(batch_no) OVER (PARTITION BY item_id, day)
)
SELECT m.day AS date, item_id, e.name, e.category, m.price::FLOAT AS price, m.quantity::INTEGER AS quantity
FROM final_measurements m JOIN final_entities e USING (item_id)
"""

CUSTOM_STAR_DELTAS = f"""{_WITH_BATCHES}, entity_deltas AS (
    SELECT n.batch_no, count(*) - count(o.batch_no) AS new_items,
           count(*) FILTER (n.name != o.name OR n.category != o.category) AS updated_items
    FROM entities n ASOF LEFT JOIN entities o ON n.item_id = o.item_id AND n.batch_no > o.batch_no
    GROUP BY 1
), measurement_deltas AS (
    SELECT n.batch_no, count(*) - count(o.batch_no) AS new_measurements,
           count(*) FILTER (n.quantity != o.quantity OR abs(o.price::FLOAT::DOUBLE - n.price) > 0.001)
               AS updated_measurements
    FROM measurements n
    ASOF LEFT JOIN measurements o ON n.item_id = o.item_id AND n.day = o.day AND n.batch_no > o.batch_no
    GROUP BY 1
)
SELECT * FROM entity_deltas JOIN measurement_deltas USING (batch_no)
"""

WEIGHTED_PRICE_INDEX = f"""{_WITH_BATCHES}, latest AS (
    SELECT * FROM dated WHERE item_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id, day ORDER BY batch_no DESC, row_id) = 1
), monthly AS (
    SELECT category, item_id, date_trunc('month', day)::DATE AS month,
           sum(quantity) AS q, sum(price * quantity) / sum(quantity) AS p
    FROM latest
    WHERE category IS NOT NULL AND isfinite(price) AND price > 0 AND quantity BETWEEN 1 AND 2147483647
    GROUP BY ALL
)
SELECT n.category, n.month, count(*) AS matched_items, sum(n.p * o.q) / sum(o.p * o.q) AS laspeyres,
       sum(n.p * n.q) / sum(o.p * n.q) AS paasche, sqrt(laspeyres * paasche) AS fisher
FROM monthly n
JOIN monthly o ON n.category = o.category AND n.item_id = o.item_id AND n.month = o.month + INTERVAL 1 MONTH
GROUP BY 1, 2
"""
