"""Strict parsing of JSON payloads whose fields may hold a value of any type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
    xxhash64,
)

from fiberbooks.functions.text import ColumnOrName, as_text

# Spark parses requested fields recursively, so limit the nesting depth to avoid a stack overflow in a task.
MAX_NESTING = 2500
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": str(MAX_NESTING),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def with_json_object(
    df: DataFrame, output_column: str, payload_column: str, fields: Sequence[str]
) -> DataFrame:
    """Add `output_column`: a struct of the payload's `fields` as variants, or null unless it is one JSON object.

    Spark stops parsing after the first JSON value and would accept `{...} junk`. The payload is therefore wrapped
    in an envelope that ends with the payload's checksum, which is only reached if the whole text is well-formed.

    JSON allows duplicate keys, but variants require a session config to accept them, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64(payload_column)
    envelope_json = concat(
        lit('{"items":['),
        col(payload_column),
        lit('],"seal":'),
        as_text(checksum),
        lit("}"),
    )
    item_schema = ", ".join(f"{field}: variant" for field in fields)
    parsed = from_json(
        envelope_json,
        f"items array<struct<{item_schema}>>, seal bigint, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    envelope = col("_envelope")
    is_valid = (
        envelope["corrupt"].isNull()
        & (envelope["seal"] == checksum)
        & (size(envelope["items"]) == 1)
    )
    return (
        # The generator blocks predicate pushdown, so each payload is parsed once however many fields are used.
        df.withColumn("_envelope", explode(array(parsed)))
        .withColumn(output_column, when(is_valid, get(envelope["items"], 0)))
        .drop("_envelope")
    )


def json_element(value: ColumnOrName, index: int) -> Column:
    """Extract an element of a JSON array; null if the value is not an array or the index is out of bounds."""
    return try_variant_get(value, f"$[{index}]", "variant")


def json_string(value: ColumnOrName) -> Column:
    """Extract the unescaped text of a JSON string; null for any other value."""
    return _cast_if_json_type(value, "STRING", "string")


def json_integer(value: ColumnOrName) -> Column:
    """Extract a JSON integer that fits in 64 bits; null for any other value."""
    return _cast_if_json_type(value, "BIGINT", "bigint")


def json_is_false(value: ColumnOrName) -> Column:
    """True for the JSON value `false` only; never null."""
    return _cast_if_json_type(value, "BOOLEAN", "boolean").eqNullSafe(False)


def json_number(value: ColumnOrName, decimal_type: str) -> Column:
    """Cast a JSON number to `decimal_type`, rounding half up; null for any other value or on overflow."""
    is_number = schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", decimal_type))


def json_date(value: ColumnOrName) -> Column:
    """Parse a JSON string holding a valid yyyy-MM-dd date; null for any other value."""
    text = json_string(value)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _cast_if_json_type(value: ColumnOrName, json_type: str, spark_type: str) -> Column:
    return when(
        schema_of_variant(value) == json_type, try_variant_get(value, "$", spark_type)
    )
