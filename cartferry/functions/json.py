"""Parse, update and serialize JSON whose schema is not known in advance.

A JSON value is a ``variant`` column and an object is a ``map<string,variant>``, so an update
preserves all other fields. Each ``as_*`` accessor returns null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def with_json_object(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless it is a valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array followed by its own hash, a sentinel that the input cannot forge. Duplicate
    keys resolve to the last value, which requires setting a session config. The ``explode``
    blocks predicate pushdown, which would parse the JSON again for each filter on the result.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(json_col)
    pair = as_list(
        F.try_parse_json(
            F.concat(F.lit("["), json_col, F.lit(","), checksum, F.lit("]"))
        )
    )
    is_valid = F.get(output_col, 1).try_cast("bigint") == checksum
    return df.withColumn(output_col, F.explode(F.array(pair))).withColumn(
        output_col, F.when(is_valid, as_object(F.get(output_col, 0)))
    )


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of its fields."""
    return value.try_cast("map<string,variant>")


def as_list(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Extract a JSON string. Numbers are not coerced to strings."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_strings(value: Column) -> Column:
    """Extract the string elements of a JSON array, dropping all others."""
    return F.array_compact(F.transform(as_list(value), as_text))


def as_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer. Quoted and fractional numbers return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def has_content(value: Column) -> Column:
    """Return whether the value is a non-empty string, array or object; never null."""
    return F.coalesce(F.to_json(value).rlike(r'(?s)^["\[{]..'), F.lit(False))


def with_members(json_object: Column, **updates: Column) -> Column:
    """Set the given fields on an object and return it as a variant. Null updates are ignored."""
    map_args = [arg for name, value in updates.items() for arg in (F.lit(name), value)]
    changes = F.map_filter(F.create_map(*map_args), lambda _, value: value.isNotNull())
    return F.to_variant_object(
        F.map_zip_with(json_object, changes, lambda _, old, new: F.coalesce(new, old))
    )


def to_json_text(value: Column | str) -> Column:
    """Serialize a struct or array to JSON, with explicit nulls and ISO 8601 timestamps."""
    return F.to_json(
        value, {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}
    )


def render_payload(root: str, document: Column, **raw_fields: Column) -> Column:
    """Serialize a struct to the JSON string ``{root: {...}}``.

    Fields whose schema varies by row cannot be stored in a struct. Pass them as JSON strings in
    ``raw_fields``; they are omitted when null.
    """
    fields = (
        F.concat(F.lit(f'"{name}":'), text, F.lit(","))
        for name, text in raw_fields.items()
    )
    document_tail = F.substr(to_json_text(document), F.lit(2))
    return F.concat_ws("", F.lit(f'{{"{root}":{{'), *fields, document_tail, F.lit("}"))
