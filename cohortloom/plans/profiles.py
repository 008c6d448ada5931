"""Entry points for profiles, skills and projects. ``person_id`` filters a query to one person."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import profiles
from cohortloom.rules import LAST_DAY
from cohortloom.sources.tables import open_tables


def person_profile(
    spark: SparkSession, data_dir: str, view: str = "person_profile"
) -> DataFrame:
    """Return all public profiles and register them as a temp view named ``view``."""
    profile_df = profiles.select_public_profile(open_tables(spark, data_dir).persons)
    profile_df.createOrReplaceTempView(view)
    return profile_df


def skill_scores(
    spark: SparkSession, data_dir: str, person_id: int | None = None
) -> DataFrame:
    """Score each listed skill by level and years of experience."""
    return profiles.with_skill_scores(_read_skills(spark, data_dir, person_id))


def top_skills(
    spark: SparkSession, data_dir: str, person_id: int | None = None, top: int = 5
) -> DataFrame:
    """Return each person's top skills by score."""
    return profiles.get_top_skills(_read_skills(spark, data_dir, person_id), top)


def ranked_skills(
    spark: SparkSession, data_dir: str, person_id: int | None = None, top: int = 5
) -> DataFrame:
    """Return each person's top-ranked skills by years and level, including ties."""
    return profiles.rank_skills(_read_skills(spark, data_dir, person_id), top)


def skill_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top-ranked people for each skill."""
    return profiles.skill_leaders(open_tables(spark, data_dir).skills, top)


def skills_backed_by_projects(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Match each listed skill to the projects that used it and report the days spent on them."""
    tables = open_tables(spark, data_dir)
    return profiles.skills_backed_by_projects(tables.skills, tables.projects, as_of)


def project_durations(
    spark: SparkSession,
    data_dir: str,
    person_id: int | None = None,
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Compute each project's duration in days, using ``as_of`` as the end of ongoing projects."""
    return profiles.compute_project_durations(
        _read_projects(spark, data_dir, person_id), as_of
    )


def projects_by_domain(
    spark: SparkSession, data_dir: str, person_id: int | None = None
) -> DataFrame:
    """Count each person's total and ongoing projects by business domain."""
    return profiles.count_projects_by_domain(_read_projects(spark, data_dir, person_id))


def projects_by_stack(
    spark: SparkSession,
    data_dir: str,
    person_id: int | None = None,
    terms: Sequence[str] = profiles.CORE_STACK,
) -> DataFrame:
    """Return projects whose technology stack contains any of the search terms."""
    return profiles.filter_projects_by_stack(
        _read_projects(spark, data_dir, person_id), terms
    )


def stack_usage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize technology usage by business domain."""
    return profiles.stack_usage_by_domain(open_tables(spark, data_dir).projects)


def _read_skills(
    spark: SparkSession, data_dir: str, person_id: int | None
) -> DataFrame:
    return profiles.filter_by_person(open_tables(spark, data_dir).skills, person_id)


def _read_projects(
    spark: SparkSession, data_dir: str, person_id: int | None
) -> DataFrame:
    return profiles.filter_by_person(open_tables(spark, data_dir).projects, person_id)
