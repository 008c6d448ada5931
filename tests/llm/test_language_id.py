import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from cohortloom.llm import queries
from cohortloom.llm.language_id import (
    SuffixAutomaton,
    identify_languages,
    train_language_models,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)


def greedy_phrase_starts(sample: bytes, text: bytes) -> list[int]:
    start_flags, start = [], 0
    for pos in range(len(text)):
        if text[start : pos + 1] not in sample:
            start = pos
        start_flags.append(int(start == pos))
    return start_flags


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=60)
)
def test_automaton_parse_matches_substring_search(sample, text):
    actual = SuffixAutomaton.of(sample.encode()).phrase_starts(text.encode())
    assert actual.tolist() == greedy_phrase_starts(sample.encode(), text.encode())


@pytest.mark.parametrize(
    "sample, text",
    [
        (generate_text(1, 300), generate_text(2, 900)),
        ("a" * 7, "a" * 4000),
        (generate_text(1, 400), generate_text(1, 500)),
    ],
    ids=["ordinary", "never in step", "one long match"],
)
def test_chunked_parse_matches_sequential_parse(sample, text):
    actual = SuffixAutomaton.of(sample.encode()).phrase_starts(text.encode())
    assert actual.tolist() == greedy_phrase_starts(sample.encode(), text.encode())


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (0, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [
        (1, None, "aa"),
        (2, generate_text(7, 9), None),
        (3, "123", "digits"),
        (4, "ka", "tiny"),
    ]
    return train_language_models(documents(spark, rows + rows[:1] * 50, "lang string"))


def test_trains_only_on_labelled_texts_with_letters(languages):
    assert sorted(languages) == ["aa", "bb", "cc", "tiny"]


def test_prediction_uses_full_text(spark, languages):
    rows = [
        (doc_id, generate_text(50, 12, lang).upper())
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    rows.append((3, generate_text(51, 2000, "bb") + generate_text(52, 9000, "cc")))
    actual = collect_row_counts(
        identify_languages(documents(spark, rows), languages), "doc_id", "lang_pred"
    )
    assert sorted(actual) == [(0, "aa"), (1, "bb"), (2, "cc"), (3, "cc")]


def test_handles_edge_case_rows(spark, languages):
    docs = documents(spark, [*make_edge_case_rows(), (1, "12 € ?")]).withColumn(
        "score", lit("stale")
    )
    actual = collect_row_counts(
        identify_languages(docs, languages), "text", "lang_pred", "score"
    )
    assert actual.total() == len(make_edge_case_rows()) + 1
    for text, lang, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (lang != "und") == has_letter == (0 < score <= 1)


def test_breaks_ties_alphabetically(spark):
    duplicates_df = documents(
        spark,
        [(1, generate_text(1, 30), "y"), (2, generate_text(1, 30), "x")],
        "lang string",
    )
    actual = collect_row_counts(
        identify_languages(duplicates_df, train_language_models(duplicates_df)),
        "lang_pred",
        "score",
    )
    assert actual == {("x", 0.5): 2}


def test_handles_empty_tables(spark, languages):
    empty_df = documents(spark, [], "lang string")
    assert identify_languages(empty_df, languages).count() == 0
    predictions_df = identify_languages(
        documents(spark, [(1, "kaki")]), train_language_models(empty_df)
    )
    assert collect_row_counts(predictions_df, "lang_pred", "score") == {("und", 0): 1}


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    (accuracy,) = (
        held_out_df.join(labels_df, "doc_id")
        .agg(expr("avg(int(lang = lang_pred))"))
        .first()
    )
    assert accuracy > 0.96
