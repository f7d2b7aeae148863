"""Key-based DataFrame operations: deduplication, uniqueness checks, upserts and nesting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name. They must all have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the highest-version row per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def with_exists(
    df: DataFrame, output_col: str, other: DataFrame, key: str
) -> DataFrame:
    """Add a boolean column for whether the key exists in ``other``. ``df`` is unique by key."""
    other_keys = other.select(key).distinct().withColumn(output_col, F.lit(True))
    return df.join(other_keys, key, "left").select(
        *df.columns, F.isnotnull(output_col).alias(output_col)
    )


def with_key_problem(df: DataFrame, key: Column, id_col: str) -> DataFrame:
    """Add ``problem``: 'no_key', 'repeated_key', or null if the key is unique.

    Rows with unique keys are joined back by ID, so a heavily duplicated key cannot skew the join.
    """
    unique_key_ids = (
        df.filter(key.isNotNull())
        .groupBy(key.alias("_key"))
        .agg(F.count("*").alias("_holders"), F.min(id_col).alias(id_col))
        .filter("_holders = 1")
        .drop("_key")
    )
    problem = F.when(key.isNull(), "no_key").when(
        F.col("_holders").isNull(), "repeated_key"
    )
    return (
        df.join(unique_key_ids, id_col, "left")
        .withColumn("problem", problem)
        .drop("_holders")
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Return the existing rows plus incoming rows with new keys. Both sides must be unique by key.

    Matched rows keep their existing values, except that each column in ``on_match`` is set by
    calling its function with the existing and incoming values.
    """
    value_cols = [name for name in existing.columns if name not in keys]
    old, new = F.col("_stored"), F.col("_incoming")
    joined = existing.select(*keys, F.struct(*value_cols).alias("_stored")).join(
        incoming.select(*keys, F.struct(*value_cols).alias("_incoming")),
        list(keys),
        "full",
    )

    def merge_column(name: str) -> Column:
        value = F.when(old.isNull(), new[name])
        if on_match and name in on_match:
            value = value.when(new.isNotNull(), on_match[name](old[name], new[name]))
        return value.otherwise(old[name]).alias(name)

    return joined.select(*keys, *map(merge_column, value_cols))


def with_children(
    parents: DataFrame,
    output_col: str,
    children: DataFrame,
    key: str,
    order_by: Sequence[Column | str] = (),
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Add an array column of each parent's child rows, empty if there are none.

    Each element is a struct of ``fields``, which defaults to all non-key columns. Elements are
    sorted by ``order_by`` and then by their own values, nulls first, for deterministic output.
    Children are aggregated before the join, so arrays on the same key reuse its partitioning.
    """
    entry = F.struct(
        *(fields or [column for column in children.columns if column != key])
    )
    entries = F.sort_array(F.collect_list(F.struct(*order_by, entry.alias("_entry"))))[
        "_entry"
    ]
    nested = children.groupBy(key).agg(entries.alias(output_col))
    return parents.join(nested, key, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def with_child(
    parents: DataFrame, output_col: str, children: DataFrame, key: str
) -> DataFrame:
    """Add a struct column with the non-key columns of each parent's single child, or null."""
    entry = F.struct(*(column for column in children.columns if column != key))
    return parents.join(children.select(key, entry.alias(output_col)), key, "left")


def with_child_counts(parents: DataFrame, key: str, **children: DataFrame) -> DataFrame:
    """Add a per-parent row count column for each named child DataFrame, using a single join."""
    tagged = union_all(
        df.select(key, F.lit(name).alias("_table")) for name, df in children.items()
    )
    counts = tagged.groupBy(key).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in children)
    )
    return parents.join(counts, key, "left").fillna(0, list(children))
