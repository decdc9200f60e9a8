"""Parse JSON and CSV lines into typed rows, with a rejection reason for each invalid line.

Spark's readers are permissive: they coerce numbers to strings and dates to timestamps, and ignore trailing text
after a JSON object. An undetected bad value would distort every downstream statistical test, so lines are parsed
by Spark with a declared schema and then validated against stricter rules.

Both decoders take a DataFrame with a ``line`` column and skip null and blank lines. They keep the input columns
and add the schema's columns plus ``reason``, which is null for accepted lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from promolift.sources.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP

# Required text format for each data type. Timestamps are ISO-8601 with Z or an offset.
TYPE_PATTERNS = {
    TIMESTAMP: r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)",
    BOOLEAN: r"(?i)true|false",
    INT: r"[+-]?\d+",
    BIGINT: r"[+-]?\d+",
    DOUBLE: r"(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan",
}

# A CSV field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
CSV_OPTIONS = {"quote": '"', "escape": '"'}

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_json(lines: DataFrame, schema: StructType, key: str | None) -> DataFrame:
    """Decode one JSON object per line. Missing fields are null and unknown fields are ignored.

    A line is rejected unless it is exactly one object whose values match the schema and whose ``key`` field,
    if specified, is not null.
    """
    record = F.col("_record")
    values = {
        field.name: _cast_json_value(record[field.name], field.dataType)
        for field in schema
    }
    checks = {
        "malformed_json": F.col("_whole") & record.isNotNull(),
        "wrong_type": F.col("_typed"),
    }
    checks |= {
        f"bad_{field.name}": _is_valid_json_value(record[field.name], field.dataType)
        for field in schema
    }
    if key:
        checks[f"missing_{key}"] = values[key].isNotNull()
    parsed_df = _parse_json(_drop_blank_lines(lines), F.col("line"), schema)
    return parsed_df.withColumns(
        {**values, "reason": _first_failed_check(checks)}
    ).drop("_record", "_whole", "_typed")


def decode_json_column(df: DataFrame, column: str, dtype: DataType) -> DataFrame:
    """Decode a nested JSON column of already decoded lines, rejecting rows where it is not a valid ``dtype``."""
    record = F.col("_record")
    reason = _first_failed_check(
        {
            f"bad_{column}": F.col("_whole")
            & F.col("_typed")
            & _is_valid_json_value(record, dtype)
        }
    )
    updates = {
        column: _cast_json_value(record, dtype),
        "reason": F.coalesce("reason", reason),
    }
    text = F.coalesce(F.col(column).cast(STRING), F.lit("null"))
    return (
        _parse_json(df, text, dtype)
        .withColumns(updates)
        .drop("_record", "_whole", "_typed")
    )


def _parse_json(df: DataFrame, text: Column, dtype: DataType) -> DataFrame:
    """Parse ``text`` into ``_record``, flagging if it is exactly one value (``_whole``) and matches ``dtype`` (``_typed``).

    The text is wrapped in a JSON envelope, so trailing content causes a syntax error, an extra array element or an
    extra field. The text cannot close the envelope early, because it would have to contain its own MD5 checksum.
    """
    envelope = (
        StructType()
        .add("found", ArrayType(_raw_json_type(dtype)))
        .add("seal", STRING)
        .add("corrupt", STRING)
    )
    wrapped = F.concat(
        F.lit('{"found":['), text, F.lit('],"seal":"'), F.md5(text), F.lit('"}')
    )
    is_envelope_valid = (F.col("_json.seal") == F.md5(text)) & (
        F.size(F.json_object_keys(wrapped)) == 2
    )
    columns = {
        "_record": F.get("_json.found", 0),
        "_whole": is_envelope_valid & (F.size("_json.found") == 1),
        "_typed": F.col("_json.corrupt").isNull(),
    }
    return (
        df.withColumn("_json", F.from_json(wrapped, envelope, JSON_OPTIONS))
        .withColumns(columns)
        .drop("_json")
    )


def decode_csv(
    lines: DataFrame,
    schema: StructType,
    key: str,
    allowed: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Decode one CSV record per line, skipping headers. Empty fields and NaN become null; whitespace is not trimmed.

    A line is rejected unless it has one field per column, its values match the schema, its ``key`` is not null,
    and each column in ``allowed`` contains one of its allowed values.
    """
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    data_lines = _drop_blank_lines(lines).filter(
        F.col("line") != ",".join(schema.names)
    )
    parsed_df = data_lines.withColumn(
        "_record", F.from_csv("line", string_schema, CSV_OPTIONS)
    )

    checks = {
        "malformed_csv": F.col("line").rlike(
            rf"\A{','.join([CSV_FIELD_PATTERN] * len(schema))}\z"
        )
    }
    values = {}
    for field in schema:
        text = F.nullif(F.col("_record")[field.name], F.lit(""))
        value = _parse_text_value(text, field.dataType)
        if field.dataType != STRING:
            checks[f"bad_{field.name}"] = text.isNull() | value.isNotNull()
        values[field.name] = (
            F.when(~F.isnan(value), value) if field.dataType == DOUBLE else value
        )
    checks[f"missing_{key}"] = values[key].isNotNull()
    checks |= {
        f"unknown_{name}": values[name].isin(*choices)
        for name, choices in (allowed or {}).items()
    }
    return parsed_df.withColumns(
        {**values, "reason": _first_failed_check(checks)}
    ).drop("_record")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line").rlike(r"\S"))


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def _parse_text_value(text: Column, dtype: DataType) -> Column:
    """Cast ``text`` to ``dtype``, returning null if it is not a valid value in the required format."""
    if dtype == STRING:
        return text
    is_well_formed = text.rlike(rf"\A(?:{TYPE_PATTERNS[dtype]})\z")
    if dtype == TIMESTAMP:
        # Seconds are optional in ISO-8601, but Spark only parses an offset that follows them.
        text = F.regexp_replace(text, r"(?<=T\d\d:\d\d)(?=[Z+-])", ":00")
    value = text.try_cast(dtype)
    return F.when(
        is_well_formed & _is_finite(value) if dtype == DOUBLE else is_well_formed, value
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) != float("inf")


def _raw_json_type(dtype: DataType) -> DataType:
    """Return the type to parse JSON with. Strings and timestamps become variants, which preserve the JSON type."""
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(field.name, _raw_json_type(field.dataType)) for field in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_raw_json_type(dtype.elementType))
    return VariantType() if dtype in (STRING, TIMESTAMP) else dtype


def _cast_json_value(raw_value: Column, dtype: DataType) -> Column:
    """Cast a value parsed with ``_raw_json_type(dtype)`` to ``dtype``."""
    if isinstance(dtype, StructType):
        fields = (
            _cast_json_value(raw_value[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
        return F.when(raw_value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(
            raw_value, lambda element: _cast_json_value(element, dtype.elementType)
        )
    return (
        _parse_text_value(raw_value.cast(STRING), dtype)
        if dtype in (STRING, TIMESTAMP)
        else raw_value
    )


def _is_valid_json_value(raw_value: Column, dtype: DataType) -> Column:
    """Check that a value parsed with ``_raw_json_type(dtype)`` is null or a valid ``dtype`` value."""
    if isinstance(dtype, StructType):
        is_valid = reduce(
            and_,
            (
                _is_valid_json_value(raw_value[field.name], field.dataType)
                for field in dtype
            ),
        )
    elif isinstance(dtype, ArrayType):
        is_valid = F.forall(
            raw_value, lambda element: _is_valid_json_value(element, dtype.elementType)
        )
    elif dtype == STRING:
        is_valid = F.schema_of_variant(raw_value).isin("STRING", "VOID")
    elif dtype == TIMESTAMP:
        is_valid = (
            F.is_variant_null(raw_value)
            | _cast_json_value(raw_value, dtype).isNotNull()
        )
    else:
        is_valid = _is_finite(raw_value) if dtype == DOUBLE else F.lit(True)
    return raw_value.isNull() | is_valid
