"""Extract campaigns from JSON event payloads.

The campaign is read from the top-level key ``utm_campaign``, falling back to ``campaign``. Strings
are returned as text and other values as compact JSON, preserving the original number formatting.
The extractors below differ only in how they handle JSON null, arrays and objects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline_outer,
    json_object_keys,
    json_tuple,
    lit,
    min_by,
    schema_of_variant,
    struct,
    substring,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from cohortloom.functions import json_text, text
from cohortloom.sources.scratch import checkpoint

CAMPAIGN_KEYS = ("utm_campaign", "campaign")

# Possible first characters of a parsed number, array or object. The parser quotes numbers that
# overflow, so the double quote is included.
_NON_STRING_START_CHARS = '-0123456789[{"'

Extractor = Callable[[], Column]


def first_value() -> Column:
    """Return the first campaign value that isn't JSON null. This is the default extractor."""
    return coalesce(*map(_value_col, CAMPAIGN_KEYS))


def first_literal() -> Column:
    """Return the value of the first key present, rendering JSON null as the string ``null``."""
    return coalesce(
        *(
            coalesce(_value_col(key), when(_has_json_null(key), "null"))
            for key in CAMPAIGN_KEYS
        )
    )


def first_scalar() -> Column:
    """Return the first campaign value that is a string, number or boolean."""
    return coalesce(
        *(when(~_is_object_or_array(key), _value_col(key)) for key in CAMPAIGN_KEYS)
    )


def has_campaign_key() -> Column:
    """Return whether either campaign key is present, even if its value is JSON null."""
    return when(first_value().isNull(), _has_json_null(*CAMPAIGN_KEYS)).otherwise(True)


# The warehouse stores these columns with each event so downstream queries can skip payload parsing.
STORED_EXTRACTOR_COLUMNS = {
    has_campaign_key: "has_campaign_key",
    first_value: "campaign",
    first_literal: "campaign_literal",
    first_scalar: "campaign_scalar",
}
STORED_EXTRACTOR_SCHEMA = "has_campaign_key boolean, campaign string, campaign_literal string, campaign_scalar string"


def with_extracted_columns(events: DataFrame, **extractors: Extractor) -> DataFrame:
    """Add one column per named extractor, replacing any stored extractor columns.

    Stored columns are reused if all the requested ones are available. Otherwise, values are
    extracted in a single pass over ``payload``. Both parsing steps are generator expressions, so
    Catalyst can't inline them into downstream filters.
    """
    base_cols = [
        column
        for column in events.columns
        if column not in STORED_EXTRACTOR_COLUMNS.values()
    ]
    if _has_stored_columns(events, extractors):
        stored_cols = (
            col(STORED_EXTRACTOR_COLUMNS[extractor]).alias(name)
            for name, extractor in extractors.items()
        )
        return events.select(*base_cols, *stored_cols)
    values = json_tuple(
        when(_may_contain_campaign_key(), col("payload")), *CAMPAIGN_KEYS
    )
    parsed = events.select(
        *base_cols, values.alias(*map(_value_column_name, CAMPAIGN_KEYS))
    )
    text_values = struct(
        *(_value_as_text(key).alias(_value_column_name(key)) for key in CAMPAIGN_KEYS)
    )
    parsed = parsed.select(*base_cols, inline_outer(array(text_values)))
    return parsed.select(
        *base_cols, *(extractor().alias(name) for name, extractor in extractors.items())
    )


def with_all_readings(events: DataFrame) -> DataFrame:
    """Add every column in ``STORED_EXTRACTOR_COLUMNS``."""
    return with_extracted_columns(
        events,
        **{name: extractor for extractor, name in STORED_EXTRACTOR_COLUMNS.items()},
    )


def with_campaign(events: DataFrame, reading: Extractor = first_value) -> DataFrame:
    """Add a ``campaign`` column, which is null for events without a campaign."""
    return with_extracted_columns(events, campaign=reading)


def get_touches(events: DataFrame) -> DataFrame:
    """Return the events that have a campaign, replacing ``payload`` with ``campaign``."""
    return _extract_from_candidates(events, campaign=first_value).filter(
        "campaign IS NOT NULL"
    )


def get_tagged_events(events: DataFrame, **extra_extractors: Extractor) -> DataFrame:
    """Like ``get_touches``, but also keep events with a JSON null campaign, returned as null."""
    extracted = _extract_from_candidates(
        events, campaign=first_value, tagged=has_campaign_key, **extra_extractors
    )
    return extracted.filter("tagged").drop("tagged")


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find campaign names that differ only in case, accents or surrounding spaces.

    Exact matching splits such a campaign across several report rows. Each name is returned with its
    touch count and its group's most frequent spelling, so the result can be used to merge them.
    """
    name_counts = checkpoint(
        get_touches(events)
        .groupBy("campaign")
        .agg(count("*").alias("touches"))
        .withColumn("folded", trim(text.fold_case_and_accents(col("campaign"))))
    )
    canonical_name = min_by("campaign", struct(-col("touches"), "campaign")).alias(
        "usual_spelling"
    )
    groups = (
        name_counts.groupBy("folded")
        .agg(canonical_name, count("*").alias("names"))
        .filter("names > 1")
    )
    return name_counts.join(groups, "folded").select(
        "usual_spelling", "campaign", "touches"
    )


def normalize_payloads(events: DataFrame) -> DataFrame:
    """Rebuild each payload as a JSON object with only ``customer_id`` and ``utm_campaign``."""
    payload = json_text.build_object(
        customer_id=col("customer_id"), utm_campaign=col("campaign")
    )
    return with_campaign(events).select(
        "id", "customer_id", "campaign", payload.alias("payload")
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Return event count, customer count and time range per top-level key and JSON type."""
    entries = explode(try_parse_json("payload").try_cast("map<string,variant>"))
    return (
        events.select(
            "customer_id", "happened_at", entries.alias("payload_key", "value")
        )
        .groupBy(
            "payload_key", json_text.get_json_type(col("value")).alias("value_type")
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("customer_id").alias("customers"),
            F.min("happened_at").alias("first_seen"),
            F.max("happened_at").alias("last_seen"),
        )
    )


def _extract_from_candidates(events: DataFrame, **extractors: Extractor) -> DataFrame:
    if not _has_stored_columns(events, extractors):
        events = events.filter(_may_contain_campaign_key())
    return with_extracted_columns(events, **extractors).drop("payload")


def _has_stored_columns(events: DataFrame, extractors: Mapping[str, Extractor]) -> bool:
    return all(
        STORED_EXTRACTOR_COLUMNS.get(extractor) in events.columns
        for extractor in extractors.values()
    )


def _may_contain_campaign_key() -> Column:
    """Prefilter by substring to skip parsing most payloads, allowing for Unicode-escaped keys."""
    return expr(r"contains(payload, 'campaign') OR contains(payload, r'\u00')")


def _value_column_name(key: str) -> str:
    return f"_{key}_value"


def _value_col(key: str) -> Column:
    return col(_value_column_name(key))


def _value_as_text(key: str) -> Column:
    """Return the key's value as text, preserving the original number formatting.

    The parser reformats numbers, so values that may contain one are read from the raw payload.
    """
    # Keep the conditions separate. If combined, the parse shared by both keys would be hoisted as a
    # common subexpression and evaluated for every row.
    raw_value = when(_is_non_string(key), json_text.get_raw_member(col("payload"), key))
    may_contain_number = lit(_NON_STRING_START_CHARS).contains(
        substring(_value_col(key), 1, 1)
    )
    return coalesce(when(may_contain_number, raw_value), _value_col(key))


def _is_non_string(key: str) -> Column:
    variant = try_variant_get(try_parse_json("payload"), f"$.{key}", "variant")
    return schema_of_variant(variant) != "STRING"


def _has_json_null(*keys: str) -> Column:
    """Return whether any of ``keys`` holds JSON null. Assumes their extracted values are null."""
    has_key = arrays_overlap(json_object_keys("payload"), lit(list(keys)))
    is_candidate = _may_contain_campaign_key() & col("payload").contains("null")
    return coalesce(when(is_candidate, has_key), lit(False))


def _is_object_or_array(key: str) -> Column:
    """Return whether the value is an object or array.

    Only values starting with a bracket need a typed parse to distinguish them from strings.
    """
    starts_with_bracket = substring(_value_col(key), 1, 1).isin("[", "{")
    return when(starts_with_bracket, _is_non_string(key)).otherwise(False)
