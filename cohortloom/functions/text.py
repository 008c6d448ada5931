"""Text normalisation for comparisons. Normalised values are compared by code point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    char_length,
    java_method,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)


def as_written(text: Column) -> Column:
    """Return the text unchanged, so comparisons are case-, accent- and whitespace-sensitive."""
    return text


def fold_case_and_padding(text: Column) -> Column:
    """Lowercase the text and trim trailing spaces."""
    return rtrim(lower(text))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip combining marks after canonical decomposition (NFD).

    Spark has no Unicode normalisation function, so non-ASCII text uses its bundled ICU library.
    Spark doesn't allow that call inside an aggregate, so select the normalised value first.
    """
    lowercased = lower(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lowercased, lit(False)
    )
    has_non_ascii = octet_length(text) > char_length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")).otherwise(
        lowercased
    )


def tag(text: Column) -> Column:
    """Normalise a skill or technology name by lowercasing and trimming it."""
    return trim(lower(text))


def parse_tags(comma_separated: Column) -> Column:
    """Split a comma-separated string into distinct, non-empty, normalised tags."""
    return array_distinct(array_remove(transform(split(comma_separated, ","), tag), ""))
