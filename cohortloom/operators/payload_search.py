"""Search the event log for payloads that contain JSON patterns."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    exists,
    explode,
    lit,
    schema_of_variant,
    to_json,
    when,
)

from cohortloom.functions import json_text
from cohortloom.model import EVENTS


def find_matching_events(events: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per pattern (numbered from 1) and matching event, in a single scan.

    Matching uses JSON containment. An object contains a pattern if it has all the pattern's keys
    and each value contains the pattern's value. An array contains a pattern if each pattern element
    is contained in one of its elements. Scalars must be equal in type and value. Payloads that
    aren't strict JSON never match.
    """
    if not patterns:
        raise ValueError("at least one pattern is needed")
    parsed = [
        json.loads(text, parse_float=Decimal, parse_int=Decimal) for text in patterns
    ]
    payload = col("payload")
    prefilters = [_may_contain(payload, pattern) for pattern in parsed]
    pattern_numbers = (
        when(prefilter & _contains(col("document"), pattern), pattern_no)
        for pattern_no, (prefilter, pattern) in enumerate(
            zip(prefilters, parsed), start=1
        )
    )
    return (
        events.filter(array_contains(array(*prefilters), True))
        .select(*EVENTS.columns, json_text.parse_strict(payload).alias("document"))
        .select(explode(array(*pattern_numbers)).alias("pattern_no"), *EVENTS.columns)
        .filter("pattern_no IS NOT NULL")
    )


def _contains(value: Column, pattern: object) -> Column:
    """Return true if the variant ``value`` contains ``pattern``, otherwise false or null."""
    if isinstance(pattern, dict):
        members = value.try_cast("map<string,variant>")
        conditions = (
            _contains(members[key], subpattern) for key, subpattern in pattern.items()
        )
        return reduce(and_, conditions, members.isNotNull())
    if isinstance(pattern, list):
        elements = value.try_cast("array<variant>")
        conditions = (_any_contains(elements, subpattern) for subpattern in pattern)
        return reduce(and_, conditions, elements.isNotNull())
    if isinstance(pattern, str):
        return (value.try_cast("string") == pattern) & (
            json_text.get_json_type(value) == "string"
        )
    if isinstance(pattern, Decimal):
        # A variant stores a number exactly unless it has an exponent or more than 38 digits.
        digits = f"{pattern:f}" if pattern else "0"
        exact = to_json(value) == (
            digits.rstrip("0").rstrip(".") if "." in digits else digits
        )
        is_double = schema_of_variant(value) == "DOUBLE"
        return when(is_double, value.try_cast("double") == float(pattern)).otherwise(
            exact
        )
    return to_json(value) == json.dumps(pattern, allow_nan=False)


def _any_contains(elements: Column, pattern: object) -> Column:
    return exists(elements, lambda element: _contains(element, pattern))


def _may_contain(payload: Column, pattern: object) -> Column:
    """Build a substring prefilter that avoids parsing most payloads.

    Payloads with a backslash always pass, because escape sequences can encode any text.
    """
    has_strings = reduce(
        and_, map(payload.contains, _iter_search_strings(pattern)), lit(True)
    )
    return has_strings | payload.contains("\\")


def _iter_search_strings(pattern: object) -> Iterator[str]:
    if isinstance(pattern, str):
        yield f'"{pattern}"'
    elif isinstance(pattern, dict):
        yield from _iter_search_strings([*pattern.values(), *pattern])
    elif isinstance(pattern, list):
        for subpattern in pattern:
            yield from _iter_search_strings(subpattern)
