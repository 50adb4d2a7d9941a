"""Upsert by key, replay sequences of upserts, and validate rows against the target schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    when,
)
from pyspark.sql.types import DataType, DateType

from indexmill.functions.dates import latest_first
from indexmill.functions.values import (
    any_of,
    is_changed,
    first_matching_label,
    fails_cast,
)
from indexmill.operators.groups import first_row_per_key
from indexmill.settings import StarLayout


def merge(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str], tolerance: float
) -> DataFrame:
    """Upsert ``source`` into ``target`` with a single join and label each row with its ``action``.

    Both sides must have one row per key. A source row always replaces the matching target row.
    ``action`` is 'inserted', 'updated', 'same' or 'untouched'; a column that is null on either
    side never makes a row 'updated'. ``previous_<column>`` holds the value before the upsert, and
    extra ``source`` columns are passed through.
    """
    value_fields = [field for field in target.schema if field.name not in key_columns]
    existing = target.withColumnsRenamed(
        {field.name: f"previous_{field.name}" for field in value_fields}
    )
    existing = existing.selectExpr("*", "true AS _stored")
    incoming = source.selectExpr("*", "true AS _incoming")
    in_source = isnotnull("_incoming")
    merged_values, change_conditions = {}, []
    for field in value_fields:
        old_value = col(f"previous_{field.name}")
        new_value = col(field.name)
        merged_values[field.name] = when(
            in_source, new_value.cast(field.dataType)
        ).otherwise(old_value)
        change_conditions.append(
            is_changed(old_value, new_value, field.dataType, tolerance)
        )
    action = (
        when(~in_source, "untouched")
        .when(isnull("_stored"), "inserted")
        .when(any_of(change_conditions), "updated")
        .otherwise("same")
    )
    merged = existing.join(incoming, list(key_columns), "full_outer").withColumns(
        {**merged_values, "action": action}
    )
    return merged.drop("_stored", "_incoming")


def replay(
    loads: DataFrame,
    key_columns: Sequence[str],
    load_column: str,
    column_types: Mapping[str, str],
    tolerance: float,
) -> DataFrame:
    """Compute each row's effect in a sequence of upserts without running them sequentially.

    ``loads`` has at most one row per key and load, so window size is bounded by the number of
    loads. Since a load replaces whole rows, a key's prior state is its row from the most recent
    earlier load, cast to ``column_types``. Adds ``is_new``, ``is_update`` and ``is_final``.
    """
    key_window = Window.partitionBy(*key_columns).orderBy(load_column)
    change_conditions = []
    for name, sql_type in column_types.items():
        target_type = DataType.fromDDL(sql_type)
        old_value = lag(name).over(key_window).cast(target_type)
        change_conditions.append(
            is_changed(old_value, col(name), target_type, tolerance)
        )
    return loads.withColumns(
        {
            "is_new": row_number().over(key_window) == 1,
            "is_update": any_of(change_conditions).eqNullSafe(True),
            "is_final": lead(load_column).over(key_window).isNull(),
        }
    )


def entity_rows(
    batch: DataFrame,
    layout: StarLayout,
    order_by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row by date for each id (and ``within``), breaking ties with ``order_by``."""
    key_columns = [layout.id_column, *within]
    projected = batch.select(
        *key_columns, layout.date_column, *order_by, *layout.entity_columns
    )
    latest = first_row_per_key(
        projected, key_columns, [latest_first(layout.date_column), *order_by]
    )
    return latest.select(*key_columns, *layout.entity_columns)


def measurement_rows(
    batch: DataFrame,
    layout: StarLayout,
    order_by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the batch's measurements. Given ``order_by``, keep the first per id and date (and ``within``)."""
    key_columns = [layout.id_column, layout.date_column, *within]
    projected = batch.select(*key_columns, *order_by, *layout.measurement_columns)
    return (
        first_row_per_key(projected, key_columns, order_by).drop(*order_by)
        if order_by
        else projected
    )


def get_final_state(
    loads: DataFrame, layout: StarLayout, load_column: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the entities and measurements that result from upserting the numbered loads in order."""
    id_column = layout.id_column
    date_column = layout.date_column
    load_desc = bitwise_not(load_column)
    ranking_columns = [id_column, date_column, load_column, *order_by]
    entities = loads.select(*ranking_columns, *layout.entity_columns)
    measurements = loads.select(*ranking_columns, *layout.measurement_columns)
    return (
        first_row_per_key(
            entities, [id_column], [load_desc, latest_first(date_column), *order_by]
        ).drop(date_column, load_column, *order_by),
        first_row_per_key(
            measurements, [id_column, date_column], [load_desc, *order_by]
        ).drop(load_column, *order_by),
    )


def load_counts(
    loads: DataFrame, layout: StarLayout, load_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Count each load's inserts and updates in both tables, starting from an empty warehouse."""
    id_column = layout.id_column
    date_column = layout.date_column
    entities = entity_rows(loads, layout, order_by, within=[load_column])
    entities = replay(
        entities, [id_column], load_column, layout.entity_columns, layout.tolerance
    )
    measurements = measurement_rows(loads, layout, order_by, within=[load_column])
    measurements = replay(
        measurements,
        [id_column, date_column],
        load_column,
        layout.measurement_columns,
        layout.tolerance,
    )
    change_columns = [load_column, "is_new", "is_update"]
    changes = entities.selectExpr(*change_columns, "true AS is_entity").union(
        measurements.selectExpr(*change_columns, "false")
    )
    return changes.groupBy(load_column).agg(
        expr("count_if(is_entity AND is_new) AS new_items"),
        expr("count_if(is_entity AND is_update) AS updated_items"),
        expr("count_if(NOT is_entity AND is_new) AS new_measurements"),
        expr("count_if(NOT is_entity AND is_update) AS updated_measurements"),
    )


def filter_storable_rows(batch: DataFrame, layout: StarLayout) -> DataFrame:
    """Keep the rows that pass the layout's key and type checks, and cast the date column to a date."""
    valid_rows = (
        with_failed_column(batch, layout)
        .filter("failed_column IS NULL")
        .drop("failed_column")
    )
    return valid_rows.withColumn(
        layout.date_column, col(layout.date_column).try_cast("date")
    )


def with_failed_column(batch: DataFrame, layout: StarLayout) -> DataFrame:
    """Add ``failed_column``: the first column that fails the layout's key or type checks, or null."""
    require_columns(batch, layout)
    date = col(layout.date_column)
    failure_conditions = [
        (isnull(layout.id_column), layout.id_column),
        (date.isNull() | fails_cast(date, DateType()), layout.date_column),
    ]
    for name, sql_type in {
        **layout.entity_columns,
        **layout.measurement_columns,
    }.items():
        failure_conditions.append(
            (fails_cast(col(name), DataType.fromDDL(sql_type)), name)
        )
    return batch.withColumn("failed_column", first_matching_label(failure_conditions))


def require_columns(batch: DataFrame, layout: StarLayout) -> None:
    """Raise ``ValueError`` unless the batch has every column of the layout."""
    required = [
        layout.id_column,
        layout.date_column,
        *layout.entity_columns,
        *layout.measurement_columns,
    ]
    if missing := [name for name in required if name not in batch.columns]:
        raise ValueError(f"The batch lacks the columns {', '.join(missing)}")
