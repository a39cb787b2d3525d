"""Lenient parsing of JSON payloads.

The sources use several names for the same field, send numbers as strings and pad their arrays. A
payload is therefore parsed with an explicit schema whose leaf fields are strings, and each field is
converted afterwards. Numbers keep their full precision, regardless of how many digits they have.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.functions.sql import let, literal, is_in, struct_of
from tillhouse.functions.text import trim_whitespace
from tillhouse.functions.times import LOCAL_OFFSET, utc_date

TEXT_TYPE = "string"
# Flags keep their JSON type, because the number 2 is true while the string "2" is false.
FLAG_TYPE = "variant"
EXACT_DECIMAL_TYPE = "decimal(34,18)"
STORED_MONEY_TYPE = "decimal(14,2)"

# String values that parse as true.
_TRUE_WORDS = ("1", "true", "yes", "y", "on")

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"

# Randomly generated so that a payload cannot spoof the JSON wrapper it is parsed in.
_SENTINEL_KEY = f"k{uuid4().hex}"

# Spark parses JSON numbers as doubles, which keep 15 digits. Longer decimals are quoted before parsing.
_LONG_FRACTION_PATTERN = (
    r"-?(?=[\d.]{16})(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]}])"
)
_UP_TO_LONG_FRACTION_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_FRACTION_PATTERN})[\d.eE+-]++)*+)({_LONG_FRACTION_PATTERN})'

# Digits beyond the scale of EXACT_DECIMAL_TYPE are truncated to avoid rounding an amount twice.
_NUMBER_PATTERN = (
    r"^([+-]?\d+(?:\.\d{1,18}(?=\d*\z)|(?:\.\d+)?(?:[eE][+-]?\d{1,3})?\z))"
)
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_SECONDS_TO_YEAR_10000 = 253_402_300_800


def struct_schema(*string_fields: str, **typed_fields: str) -> str:
    """Build a struct DDL schema from string field names, followed by explicitly typed fields."""
    fields = {**dict.fromkeys(string_fields, TEXT_TYPE), **typed_fields}
    return (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in fields.items())
        + ">"
    )


def array_schema(element_type: str) -> str:
    """Build an array DDL schema with the given element type."""
    return f"array<{element_type}>"


def schema_with_sentinel(schema: str) -> str:
    """Add the sentinel field to a struct schema. Required for the elements of a ``bare_list``."""
    return schema.replace("struct<", "struct<_seal:string,", 1)


def with_parsed_body(
    polls: DataFrame, schema: str, bare_list: str | None = None
) -> DataFrame:
    """Add ``body``, the payload parsed with the struct ``schema``, and ``is_broken``.

    A payload is malformed unless it is exactly one complete JSON value within the parser's nesting
    limit of about 1,000 levels. Malformed payloads get a null body, and are only detected here.
    If a ``bare_list`` schema is given, top-level arrays are parsed into an extra ``bare_list`` column.

    Spark's parsers stop after the first value, so the payload is wrapped in an array followed by a
    sentinel, and the array must contain only those two. The fast parser fails on any type mismatch;
    only those payloads are reparsed as a variant, which nulls just the mismatched value. Producing
    the columns from a generator stops the optimizer from inlining the parser into each filter on them.
    """
    is_array = (
        r"startswith(trim(LEADING ' \t\r\n' FROM payload), '[')"
        if bare_list
        else "false"
    )
    quoted = f"""regexp_replace(payload, {literal(_UP_TO_LONG_FRACTION_PATTERN)}, '$1"$2"')"""
    sentinel = f'{{"_seal":"{_SENTINEL_KEY}"}}'
    wrapped = (
        f"""concat(IF({is_array}, '{{"{_SENTINEL_KEY}_list":[', '{{"{_SENTINEL_KEY}":['), """
        rf"IF(payload RLIKE r'[\d.]{{16}}', {quoted}, payload), IF({is_array}, ',[{sentinel}]]}}', ',{sentinel}]}}'))"
    )
    fields = f"{_SENTINEL_KEY}:{array_schema(schema_with_sentinel(schema))},{_SENTINEL_KEY}_list:{array_schema(bare_list or array_schema(struct_schema('_seal')))}"
    parsed = let(
        "framed",
        wrapped,
        let(
            "direct",
            f"from_json(framed, 'struct<{fields},misfit:string>', {_STRICT_JSON_OPTIONS})",
            f"IF(direct.misfit IS NULL, struct(direct.{_SENTINEL_KEY}, direct.{_SENTINEL_KEY}_list), "
            f"try_variant_get(try_parse_json(framed), '$', 'struct<{fields}>'))",
        ),
    )
    values = f"parsed.{_SENTINEL_KEY}"
    arrays = f"parsed.{_SENTINEL_KEY}_list"
    is_valid = f"coalesce(get({values}, 1)._seal, get(get({arrays}, 1), 0)._seal) <=> '{_SENTINEL_KEY}'"
    columns = {
        "is_broken": f"NOT ({is_valid})",
        "body": f"CASE WHEN {is_valid} THEN {values}[0] END",
    }
    if bare_list:
        columns["bare_list"] = f"CASE WHEN {is_valid} THEN {arrays}[0] END"
    return polls.selectExpr(
        "*", f"inline(transform(array({parsed}), parsed -> {struct_of(**columns)}))"
    )


def with_broken_flag(polls: DataFrame) -> DataFrame:
    """Add ``is_broken`` to flag malformed payloads, without keeping the parsed body."""
    return with_parsed_body(polls, struct_schema("id")).drop("body")


def filter_objects(array_expr: str) -> str:
    """Remove null elements from an array. A null array becomes an empty array."""
    return (
        f"coalesce(filter({array_expr}, candidate -> candidate IS NOT NULL), array())"
    )


def number(text: str, data_type: str = EXACT_DECIMAL_TYPE) -> str:
    """Parse a string as a decimal, unrounded by default. Missing or invalid values become 0.

    The string is validated first because even Spark's ``try_cast`` hangs on a huge negative exponent.
    """
    return finished(f"regexp_extract({text}, r'{_NUMBER_PATTERN}', 1)", data_type)


def amount(text: str) -> str:
    """Parse a string as the money type used in the fact tables."""
    return number(text, STORED_MONEY_TYPE)


def nonzero_or(value: str, fallback: str) -> str:
    """Return the value, or the fallback if it is 0 or null. The sources send 0 for unknown amounts."""
    return let("stated", value, f"IF(stated <> 0, stated, {fallback})")


def finished(value: str, data_type: str = STORED_MONEY_TYPE) -> str:
    """Cast a computed number to its storage type. Overflow yields 0, like any other invalid number."""
    return f"coalesce(try_cast({value} AS {data_type}), CAST(0 AS {data_type}))"


def parse_flag(value: str) -> str:
    """Parse a ``FLAG_TYPE`` field as a boolean: true for JSON true, a non-zero number or one of ``_TRUE_WORDS``."""
    is_true_string = is_in(
        f"lower({trim_whitespace(f'CAST({value} AS string)')})", _TRUE_WORDS
    )
    return f"coalesce(IF(schema_of_variant({value}) = 'STRING', {is_true_string}, try_cast({value} AS boolean)), false)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string, epoch seconds or epoch milliseconds as a timestamp; otherwise return null.

    ISO strings without a UTC offset are treated as local time.
    """
    time_padding = f"substr('YYYY-MM-DD 00:00:00', octet_length({text}) + 1)"
    local_timestamp = (
        f"try_cast(concat({text}, {time_padding}, '{LOCAL_OFFSET}') AS timestamp)"
    )
    with_seconds = f"regexp_replace({text}, r'^(.{{16}})(?!:)', '$1:00')"
    epoch_micros = let(
        "epoch",
        f"CAST({text} AS decimal(24,6))",
        f"CASE WHEN epoch > {10**12} AND epoch < {_SECONDS_TO_YEAR_10000 * 1000} THEN epoch * 1000 "
        f"WHEN epoch > {10**9} AND epoch < {_SECONDS_TO_YEAR_10000} THEN epoch * 1000000 END",
    )
    return (
        rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}({_TIME_PATTERN})?\z' THEN {local_timestamp} "
        rf"WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN try_cast({with_seconds} AS timestamp) "
        rf"WHEN {text} RLIKE r'^\d{{10,15}}(\.\d+)?\z|^\d\.\d+E(9|1[0-4])\z' "
        f"THEN timestamp_micros(CAST({epoch_micros} AS bigint)) END"
    )


def parse_leading_date(text: str) -> str:
    """Parse a ``YYYY-MM-DD`` prefix as a date, returning null if it is missing or invalid."""
    return f"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}' THEN try_cast(substr({text}, 1, 10) AS date) END"


def parse_source_date(text: str, timestamp: str) -> str:
    """Return the date as written in the source string, or the UTC date for epoch values.

    ``timestamp`` is the result of ``parse_timestamp(text)``.
    """
    return f"CASE WHEN {timestamp} IS NOT NULL THEN coalesce({parse_leading_date(text)}, {utc_date(timestamp)}) END"
