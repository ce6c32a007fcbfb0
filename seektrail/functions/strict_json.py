"""Strict JSON decoding.

Schemas declare two kinds of field. A ``string`` field accepts any value: JSON strings are unescaped
and other values become their JSON text. A ``variant`` field preserves the original type for the
``as_*`` functions to validate. A type mismatch in one field therefore never fails the whole document.

Variants are slow to build and cast. `with_typed_json_struct` avoids them for documents whose fields
all have the expected types.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_struct(
    rows: DataFrame, output_col: str, raw_col: str, fields_ddl: str
) -> DataFrame:
    """Parse the bytes in `raw_col` into a struct column `output_col` with schema `fields_ddl`.

    The struct is null unless the bytes are exactly one UTF-8 JSON object and every field declared
    as a struct is an object, null or absent. For duplicate keys, the last value is used. Spark only
    allows duplicate keys in variants through a session config, which this function enables.
    """
    _allow_duplicate_keys(rows)
    return (
        rows.withColumn(output_col, _parse(_wrap_with_checksum(raw_col), fields_ddl))
        .withColumn(
            output_col, _reparse_if_corrupt(F.col(output_col), raw_col, fields_ddl)
        )
        .withColumn(output_col, _verify_and_unwrap(F.col(output_col), raw_col))
    )


def with_typed_json_struct(
    rows: DataFrame,
    output_col: str,
    raw_col: str,
    fields_ddl: str,
    typed_fields_ddl: str,
    convert: Callable[[Column], Column],
) -> DataFrame:
    """Like `with_json_struct` followed by `convert`, giving a struct of `typed_fields_ddl`.

    Typed fields may be ``boolean``, ``int`` or ``bigint`` where `convert` applies `as_boolean` or
    `as_integer`. Documents matching the typed schema are parsed directly; others fall back to variants.
    """
    _allow_duplicate_keys(rows)
    parsed = _evaluate_once(
        _parse(_wrap_with_checksum(raw_col), fields_ddl),
        lambda first_parse: _reparse_if_corrupt(first_parse, raw_col, fields_ddl),
    )
    fallback = _evaluate_once(
        _evaluate_once(parsed, lambda envelope: _verify_and_unwrap(envelope, raw_col)),
        convert,
    )
    typed_df = rows.withColumn(
        output_col, _parse(_wrap_with_checksum(raw_col), typed_fields_ddl)
    )
    return typed_df.withColumn(
        output_col, F.coalesce(_verify_and_unwrap(F.col(output_col), raw_col), fallback)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func`, evaluating `value` only once and only for rows that reach this expression."""
    return F.transform(F.array(value), func)[0]


def _allow_duplicate_keys(rows: DataFrame) -> None:
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _checksum(raw_col: str) -> Column:
    return F.xxhash64(raw_col).cast("string")


def _wrap_with_checksum(raw_col: str) -> Column:
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the text in an
    # array with its checksum, which must then be parsed as the second element.
    text = F.try_validate_utf8(F.col(raw_col).cast("string"))
    checksum = _checksum(raw_col)
    return F.concat(
        F.lit('{"list":['), text, F.lit(',{"checksum":"'), checksum, F.lit('"}]}')
    )


def _parse(envelope_json: Column, fields_ddl: str) -> Column:
    schema = f"list array<struct<{fields_ddl}, checksum: string>>, corrupt string"
    return F.from_json(envelope_json, schema, _OPTIONS)


def _reparse_if_corrupt(parsed: Column, raw_col: str, fields_ddl: str) -> Column:
    # A value of the wrong type is harmless if a duplicate key overrides it. A variant round trip drops it.
    deduplicated = _parse(
        F.to_json(F.try_parse_json(_wrap_with_checksum(raw_col))), fields_ddl
    )
    return F.when(F.isnull(parsed["corrupt"]), parsed).otherwise(deduplicated)


def _verify_and_unwrap(parsed: Column, raw_col: str) -> Column:
    is_valid = F.isnull(parsed["corrupt"]) & (
        F.get(parsed["list"], 1)["checksum"] == _checksum(raw_col)
    )
    return F.when(is_valid, F.get(parsed["list"], 0))


def has_member(raw_col: str, key: str) -> Column:
    """Check whether the JSON object in `raw_col` contains `key`, even with a null value."""
    return F.array_contains(F.json_object_keys(F.col(raw_col).cast("string")), key)


def as_boolean(variant: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(
        F.schema_of_variant(variant) == "BOOLEAN", variant.try_cast("boolean")
    )


def as_integer(variant: Column, data_type: str) -> Column:
    """Return the value if it is an integer literal that fits `data_type`, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast(data_type))


def as_number(variant: Column, data_type: str) -> Column:
    """Return the value if it is a number in any notation that fits `data_type`, otherwise null."""
    is_number = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, variant.try_cast(data_type))


def as_string(variant: Column) -> Column:
    """Return the unescaped value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def extract(rows: DataFrame, keep: Sequence[str], **values: Column) -> DataFrame:
    """Select the `keep` columns and named `values` so downstream filters don't reparse the JSON.

    Catalyst inlines a projection's expressions into filters during predicate pushdown, but it
    doesn't inline a generator's output.
    """
    struct_array = F.array(
        F.struct(*(value.alias(name) for name, value in values.items()))
    )
    return rows.withColumn("_values", struct_array).selectExpr(
        *keep, "inline_outer(_values)"
    )
