"""Helpers for parsing untrusted text into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projection's expressions into the filter, which would re-parse the text
    for every predicate. Filters on a generator's output are not pushed below it.
    """
    columns_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(columns_struct)))


def piece(text: Column, delimiter: str, position: int) -> Column:
    """Extract the delimited field at ``position`` (1 is the first, -1 the last). The field must exist in ``text``.

    Unlike ``split``, this builds no array and costs nothing when the field is unused.
    """
    substring = substring_index(text, delimiter, position)
    return (
        substring
        if abs(position) == 1
        else substring_index(substring, delimiter, -1 if position > 0 else 1)
    )


def with_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless the text is one complete JSON value.

    Spark's parser stops after the first value and would read ``404 not found`` as a number. To reject trailing
    content, the text is wrapped in an array with its hash as a sentinel, which must parse as the second element.

    Objects with duplicate keys are valid JSON, and the last value is kept. Spark only supports this through
    a config setting, so this function enables it on the session of ``df``.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    sentinel = xxhash64(text)
    parsed = df.withColumn(
        name, try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    )
    is_complete = try_variant_get(name, "$[1]", "bigint") == sentinel
    return parsed.withColumn(
        name, when(is_complete, try_variant_get(name, "$[0]", "variant"))
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is an unquoted JSON number; otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_digits(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string or integer; otherwise return null."""
    return when(
        schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )
