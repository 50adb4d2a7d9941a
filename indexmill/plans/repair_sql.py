"""DuckDB SQL equivalent of the ``repair`` job."""

REPAIR_WAREHOUSE = """
WITH items AS (
    SELECT item_id, item_desc FROM restored_items QUALIFY row_id = max(row_id) OVER (PARTITION BY item_id)
)
SELECT date, item_id, item_desc, item_index, row_id FROM restored_indices JOIN items USING (item_id)
WHERE date IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY date, item_id)
"""
