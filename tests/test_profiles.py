"""Tests for parameter handling, tie-breaking and sort order in the skill and project queries."""

from __future__ import annotations

from datetime import date

import pytest

from cohortloom.plans import profiles
from tests.support import collect_rows, write_tables

# (level, years) for each of person 1's skills. Skill IDs start at 1.
STRENGTHS = [(5, 7), (5, 7), (5, 6), (4, 5), (4, 5), (4, 5), (4, 5), (4, 4)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    skills = [
        (n, 1, f"s{n}", level, years, None if n == 7 else "2025-01-01")
        for n, (level, years) in enumerate(STRENGTHS, start=1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("profiles"),
        persons=[(1, "Ana", "Baker", "Lisbon", "Own", 3, "not for the view")],
        person_skills=[*skills, (99, 2, "other", 5, 30, None)],
        person_projects=[
            (1, 1, "d", "Lead", "Shop", "2025-01-01", None, None, "javascript"),
            (2, 1, "c", "Lead", "Bank", "2024-01-01", "2024-12-31", None, "SQLite"),
            (3, 1, "b", "Lead", "Shop", "2024-01-02", "2024-01-01", None, "Go, 100%"),
            (4, 1, "a", "Lead", None, "2024-01-01", "2024-01-01", None, None),
            (5, 2, "e", "Lead", "Shop", "2020-01-01", None, None, "Java"),
        ],
    )


def test_top_skills_sorts_null_dates_first_on_tied_scores(spark, folder):
    top_skills_df = profiles.top_skills(spark, folder, person_id=1).orderBy("position")
    assert [row.skill_id for row in top_skills_df.collect()] == [1, 2, 3, 7, 4]


def test_tied_ranks_can_exceed_five_rows(spark, folder):
    ranked_df = profiles.ranked_skills(spark, folder, person_id=1)
    assert sorted(row.r for row in ranked_df.collect()) == [1, 1, 3, 4, 4, 4, 4]


def test_projects_are_sorted_by_descending_duration_as_of_date(spark, folder):
    durations_df = profiles.project_durations(
        spark, folder, person_id=1, as_of=date(2025, 1, 31)
    )
    assert collect_rows(durations_df, "project_id", "duration_days") == [
        (2, 365),
        (1, 30),
        (4, 0),
        (3, -1),
    ]


def test_domains_are_sorted_by_descending_project_count(spark, folder):
    assert collect_rows(profiles.projects_by_domain(spark, folder, person_id=1)) == [
        (1, "Shop", 2, 1),
        (1, "Bank", 1, 0),
        (1, None, 1, 0),
    ]


@pytest.mark.parametrize(
    ("terms", "titles"), [(["JAVA", "sql"], "cde"), (["%"], "b"), (["_"], ""), ([], "")]
)
def test_stack_search_matches_terms_literally_and_sorts_by_title(
    spark, folder, terms, titles
):
    matched_df = profiles.projects_by_stack(spark, folder, terms=terms)
    assert "".join(row.title for row in matched_df.collect()) == titles


def test_person_profile_replaces_existing_view(spark, folder, empty_dir):
    profiles.person_profile(spark, empty_dir)
    profiles.person_profile(spark, folder)
    profile_df = spark.sql("SELECT * FROM person_profile")
    assert collect_rows(profile_df) == [(1, "Ana", "Baker", "Lisbon", "Own", 3)]
