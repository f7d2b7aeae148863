"""Pivot entity-attribute-value (EAV) rows into one typed row per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.settings import Settings

# Values of entity_type_id.
ACCOUNT, SAVED_ADDRESS, PRODUCT = 1, 2, 4

# Value column for each non-text attribute.
VALUE_COLUMNS = {
    "status": "int_value",
    "visibility": "int_value",
    "tax_class": "int_value",
    "price": "decimal_value",
    "weight": "decimal_value",
}


def filter_store_values(
    values: DataFrame, entity_type: int, settings: Settings
) -> DataFrame:
    """Filter attribute rows to one entity type in the store being migrated."""
    return values.filter(
        (F.col("entity_type_id") == entity_type)
        & (F.col("store_id") == settings.store_id)
    )


def attribute_rows(
    values: DataFrame, entity_type: int, names: Sequence[str], settings: Settings
) -> DataFrame:
    """Restrict ``filter_store_values`` to the named attributes, using predicate pushdown."""
    is_requested = F.col("attribute_id").isin(
        [settings.attribute_ids[name] for name in names]
    )
    return filter_store_values(values, entity_type, settings).filter(is_requested)


def pivot_attributes(
    values: DataFrame,
    names: Sequence[str],
    settings: Settings,
    required: Sequence[str] = (),
    parent_from: str | None = None,
) -> DataFrame:
    """Pivot ``values`` to one row per ``entity_id`` and one column per name, in a single shuffle.

    If an attribute has multiple rows, the latest is used, even if its value is null. Column
    ``missing`` lists the ids of the ``required`` attributes that have no row at all.
    ``parent_from`` names the attribute whose row supplies ``parent_id``.
    """
    ids = settings.attribute_ids

    def latest_sql(column: str, name: str) -> str:
        return f"max_by({column}, value_id) FILTER (WHERE attribute_id = {ids[name]:d})"

    columns = [
        f"{latest_sql(VALUE_COLUMNS.get(name, 'text_value'), name)} AS {name}"
        for name in names
    ]
    if parent_from:
        columns.append(f"{latest_sql('parent_id', parent_from)} AS parent_id")
    if required:
        missing_ids_sql = ", ".join(
            f"if(bool_or(attribute_id = {attribute_id:d}), NULL, {attribute_id:d})"
            for attribute_id in sorted(ids[name] for name in required)
        )
        columns.append(f"array_compact(array({missing_ids_sql})) AS missing")
    return values.groupBy("entity_id").agg(*map(F.expr, columns))


def read_attributes(
    values: DataFrame,
    entity_type: int,
    names: Sequence[str],
    settings: Settings,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return the named attributes of entities that have a row for every required attribute."""
    rows = attribute_rows(values, entity_type, names, settings)
    entities = pivot_attributes(rows, names, settings, required)
    return (
        entities.filter("size(missing) = 0").drop("missing") if required else entities
    )
