"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from cohortloom.functions import dates, json_text, text
from cohortloom.functions.dates import DateWindow
from cohortloom.operators import campaigns
from tests import one_by_one
from tests.awkward_shop import MALFORMED_JSON, EDGE_PAYLOADS
from tests.support import assert_same_rows, collect_rows


def apply_to_values(spark, column_fn, values):
    input_df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]


def test_wrapped_elapsed_and_calendar_month_offsets(spark, as_if_huge):
    cases = {
        ("2025-01-31", "2025-02-01"): (0, 0, 1),
        ("2025-01-31", "2025-02-28"): (0, 0, 1),
        ("2025-01-10 18:00:00", "2025-02-10 09:00:00"): (1, 0, 1),
        ("2025-01-10", "2026-02-14"): (1, 13, 13),
        ("2025-01-10", "2024-12-20"): (0, 0, -1),
        ("2025-01-10", "2023-12-09"): (-1, -13, -13),
        ("2023-12-31 12:00:00", "2024-03-01"): (2, 2, 3),
        ("2023-12-31", "2023-11-30 17:00:00"): (-1, -1, -1),
        ("2025-02-09 03:00:00", "2025-03-09 02:30:00"): (1, 0, 1),
    }
    pairs_df = spark.createDataFrame(pa.table(list(zip(*cases)), ["start", "moment"]))
    timestamp_cols = [F.col(name).cast("timestamp_ntz") for name in pairs_df.columns]
    offset_fns = (
        dates.month_offset_wrapped,
        dates.month_offset_elapsed,
        dates.month_offset_calendar,
    )
    assert collect_rows(
        pairs_df.select(*(fn(*timestamp_cols) for fn in offset_fns))
    ) == list(cases.values())


def test_elapsed_months_match_duckdb_age_function(spark):
    timestamps = [
        str(datetime(2024, month, 1) + timedelta(hours=hours))
        for month in (1, 2, 3, 5, 12)
        for hours in range(-84, 36, 12)
    ]
    pairs = pa.table(list(zip(*product(timestamps, timestamps))), ["a", "b"])
    age_sql = "age(b::timestamp, a::timestamp)"
    expected = (
        duckdb.from_arrow(pairs)
        .select(f"a, b, 12 * year({age_sql}) + month({age_sql})")
        .fetchall()
    )
    elapsed_months = dates.month_offset_elapsed(
        *(F.col(name).cast("timestamp_ntz") for name in "ab")
    )
    assert_same_rows(
        spark.createDataFrame(pairs).select("a", "b", elapsed_months), expected
    )


def test_date_window_includes_entire_end_date(spark):
    window = DateWindow(date(2025, 1, 1), date(2025, 1, 31))
    end_of_day = "23:59:59.999999"
    timestamps = [
        f"2024-12-31 {end_of_day}",
        "2025-01-01",
        f"2025-01-31 {end_of_day}",
        "2025-02-01",
    ]
    in_window = apply_to_values(
        spark, lambda col: window.contains(col.cast("timestamp_ntz")), timestamps
    )
    assert in_window == [False, True, True, False]


def test_text_folding_normalizes_only_case_and_accents_or_padding(spark):
    values = ["PÁID", "Páid", " Paid  ", "Ёлка\t", "Øß", None]
    assert apply_to_values(spark, text.fold_case_and_accents, values) == [
        "paid",
        "paid",
        " paid  ",
        "елка\t",
        "øß",
        None,
    ]
    assert apply_to_values(spark, text.fold_case_and_padding, values) == [
        "páid",
        "páid",
        " paid",
        "ёлка\t",
        "øß",
        None,
    ]


def test_strict_json_requires_single_value_without_duplicate_keys(spark):
    def is_strict_json(document):
        return json_text.parse_strict(document).isNotNull()

    assert not any(apply_to_values(spark, is_strict_json, MALFORMED_JSON))
    assert all(
        apply_to_values(
            spark,
            is_strict_json,
            [*EDGE_PAYLOADS, " true\n", '"}"', "-0.0e-7", '{"a":"}"}'],
        )
    )


def test_parsing_fuzzed_json_objects_matches_strict_reference_parser(spark):
    """Fuzz the parser with randomly mutated synthetic JSON documents."""
    rng = Random(11)
    valid_documents = [
        '{"a":1.50,"b":"x\\":2.0","c":-0,"d":null}',
        ' { "a" : 1e3 , "b" : true , "c" : "\\u00e9\\\\" } ',
        '{"a":12345678901234567890123456789012345678901,"b":"}"}',
        '{"a":7,"b":"plain"}',
    ]
    noise_chars = "{}[]\",:\\ \t\n\x0c\x00\xa0-+.eE019abu/'"
    documents = []
    for _ in range(20_000):
        characters = list(rng.choice(valid_documents))
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(characters) + 1)
            inserted = rng.choices(noise_chars, k=rng.randint(0, 1))
            characters[position : position + rng.randint(0, 1)] = inserted
        documents.append("".join(characters))

    def parse_to_map(document):
        return json_text.parse_object_preserving_numbers(document).cast(
            "map<string,string>"
        )

    for document, actual in zip(
        documents, apply_to_values(spark, parse_to_map, documents)
    ):
        expected = one_by_one.parse_json_object(document)
        if expected is not None:
            expected = {
                key: "true" if value is True else value
                for key, value in expected.items()
            }
        assert actual == expected, document


def test_extracts_campaign_columns_from_payload(spark):
    cases = {
        '{"campaign":"B","utm_campaign":"A"}': (True, "A", "A", "A"),
        '{"utm_campaign":"","campaign":"B"}': (True, "", "", ""),
        '{"utm_campaign":null,"campaign":"X"}': (True, "X", "null", "X"),
        '{"utm_campaign":[1, 2],"campaign":5}': (True, "[1,2]", "[1,2]", "5"),
        '{"campaign":"[1,2]"}': (True, "[1,2]", "[1,2]", "[1,2]"),
        '{"c\\u0061mpaign":null}': (True, None, "null", None),
        '{"Campaign":"A","inner":{"campaign":null}}': (False, None, None, None),
        '["campaign", null]': (False, None, None, None),
    }
    for number in (
        "1e999",
        "0.12345678901234567891",
        "0.12345678901234567892",
        "-0.0",
        "1.50",
    ):
        cases[f'{{"a":1,"campaign": {number} }}'] = (True, number, number, number)
    for nested in (
        "[1.0]",
        "[1.0,0.0001]",
        '{"b":1,"a":0.0001}',
        r'["🪁","\\uD83D\" 1",1e2]',
    ):
        cases[f'{{"campaign":{nested.replace(",", " , ")}}}'] = (
            True,
            nested,
            nested,
            None,
        )
    extracted_df = campaigns.with_extracted_columns(
        spark.createDataFrame(pa.table({"payload": list(cases)})),
        tagged=campaigns.has_campaign_key,
        value=campaigns.first_value,
        literal=campaigns.first_literal,
        scalar=campaigns.first_scalar,
    )
    assert {row[0]: row[1:] for row in collect_rows(extracted_df)} == cases
