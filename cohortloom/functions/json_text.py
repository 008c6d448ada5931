"""Validate, parse and build JSON strings with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    get_json_object,
    lit,
    md5,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_FLAT_OBJECT_PATTERN = r"\A\{[^{}\[]*+\}\z"

# Matches numbers the parser would reformat: fractions, exponents, 19+ digits or negative zero.
_NON_CANONICAL_NUMBER_PATTERN = r'"\s*:\s*(?:-?\d++[.eE]|-?\d{19}|-0)'

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'


def is_flat_object(text: Column) -> Column:
    """Fast-path check for the common case: outer braces with no nested objects or arrays."""
    return text.rlike(_FLAT_OBJECT_PATTERN)


def parse_strict(text: Column) -> Column:
    """Parse exactly one RFC 8259 value as a variant; return null if invalid or a key is duplicated."""
    is_single_value = when(is_flat_object(text), True).otherwise(
        _has_no_trailing_content(text)
    )
    return when(is_single_value, try_parse_json(text))


def parse_object_preserving_numbers(text: Column) -> Column:
    """Parse a strict JSON object as a variant, preserving number formatting; null if invalid."""
    quoted_numbers = when(
        try_parse_json(text).isNotNull(),
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    )
    lossless_json = when(
        text.rlike(_NON_CANONICAL_NUMBER_PATTERN), quoted_numbers
    ).otherwise(text)
    is_single_object = when(is_flat_object(text), True).when(
        text.rlike(_OBJECT_START_PATTERN), _has_no_trailing_content(text)
    )
    return when(is_single_object, try_parse_json(lossless_json))


def get_raw_member(text: Column, key: str) -> Column:
    """Return a non-string top-level member as compact JSON, preserving numbers and keys verbatim.

    Numbers are quoted before parsing and prefixed with a hash that can't occur in the input. The
    parser escapes non-BMP characters as surrogate pairs, so only those escapes are decoded.
    """
    marker = md5(text)
    marked = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, concat(lit('$1"#'), marker, lit('$2"'))
    )
    number_pattern = concat(lit('"?#'), marker, lit('([^"]*)"?'))
    compact_json = regexp_replace(
        get_json_object(marked, f"$.{key}"), number_pattern, "$1"
    )
    backslashes_encoded = replace(compact_json, lit("\\\\"), lit(r"\u005c\u005c"))
    escaped = regexp_replace(backslashes_encoded, r'"|\\(?!u005c|uD[89A-F])', r"\\$0")
    return try_parse_json(concat(lit('"'), escaped, lit('"'))).cast("string")


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type from its Spark type prefix. The variant must not be SQL null."""
    json_type_by_prefix = expr(
        "map('STR', 'string', 'OBJ', 'object', 'ARR', 'array', 'BOO', 'boolean', 'VOI', 'null')"
    )
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(json_type_by_prefix, type_prefix), lit("number"))


def build_object(**fields: Column) -> Column:
    """Serialise the given fields to a JSON object, writing null values as JSON null."""
    members = struct(*(value.alias(key) for key, value in fields.items()))
    return to_json(members, {"ignoreNullFields": "false"})


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parser ignores trailing text.

    The text is a single value if and only if it parses as both an array element and a member value.
    """
    as_element = try_parse_json(concat(lit("["), text, lit("]")))
    as_member = try_parse_json(concat(lit('{"":'), text, lit("}")))
    return as_element.isNotNull() & as_member.isNotNull()
