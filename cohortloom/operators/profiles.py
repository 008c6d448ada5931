"""Rankings and summaries of people's skills and projects, for one person or for all at once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    row_number,
)

from cohortloom.functions import text
from cohortloom.operators import skew

# Default search terms for the tech stack filter.
CORE_STACK = ("Java", "SQL")


def filter_by_person(df: DataFrame, person_id: int | None) -> DataFrame:
    """Filter skills or projects to one person, or return all rows if ``person_id`` is None."""
    return df if person_id is None else df.filter(col("person_id") == person_id)


def select_public_profile(persons: DataFrame) -> DataFrame:
    """Select the public profile columns, which exclude the summary."""
    return persons.drop("summary").withColumnRenamed("id", "person_id")


def with_skill_scores(skills: DataFrame) -> DataFrame:
    """Add a ``score`` column that weights one level as two years of use."""
    scored = skills.withColumn("score", expr("2 * level + years"))
    return scored.withColumnRenamed("id", "skill_id")


def get_top_skills(skills: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each person's top skills by score, then by most recent use (null dates first).

    Spark applies the window's row limit within each input partition before the shuffle.
    """
    rank_window = Window.partitionBy("person_id").orderBy(
        desc("score"), desc_nulls_first("last_used"), "skill_id"
    )
    return (
        with_skill_scores(skills)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("person_id", "position", "skill_id", "name", "level", "years", "score")
    )


def rank_skills(skills: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each person's skills by years, then level, keeping ranks up to ``top_n`` with ties.

    Any number of rows can tie, so the window ranks groups of tied rows instead of individual rows.
    """
    group_keys = ["person_id", "years", "level"]
    rank_window = Window.partitionBy("person_id").orderBy(desc("years"), desc("level"))
    ranks = (
        skills.groupBy(*group_keys)
        .agg(count("*").alias("tied"))
        .withColumn("group_no", row_number().over(rank_window))
        .filter(col("group_no") <= top_n)
        .withColumn("r", F.sum("tied").over(rank_window) - col("tied") + 1)
        .filter(col("r") <= top_n)
    )
    return skew.join_lookup(skills, ranks, group_keys, "id").selectExpr(
        "person_id", "id AS skill_id", "name", "years", "level", "CAST(r AS int) AS r"
    )


def skill_leaders(skills: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top-scoring people for each skill, with the number of people who have it."""
    max_scores = (
        _with_skill_tag(with_skill_scores(skills))
        .groupBy("skill", "person_id")
        .agg(F.max("score").alias("score"))
    )
    holder_counts = max_scores.groupBy("skill").agg(count("score").alias("holders"))
    rank_window = Window.partitionBy("skill").orderBy(desc("score"), "person_id")
    return (
        max_scores.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(holder_counts, "skill")
        .select("skill", "position", "person_id", "score", "holders")
    )


def compute_project_durations(projects: DataFrame, as_of: date) -> DataFrame:
    """Compute project durations in days, longest first per person.

    Ongoing projects are measured up to ``as_of``.
    """
    days = datediff(coalesce("end_date", lit(as_of)), "start_date")
    durations = projects.withColumnRenamed("id", "project_id").select(
        "person_id",
        "project_id",
        "title",
        "role",
        "domain",
        days.alias("duration_days"),
    )
    return durations.orderBy("person_id", desc("duration_days"), "project_id")


def count_projects_by_domain(projects: DataFrame) -> DataFrame:
    """Count total (``projetos``) and ongoing (``em_andamento``) projects per person and domain."""
    return (
        projects.groupBy("person_id", "domain")
        .agg(
            count("*").alias("projetos"),
            count_if(isnull("end_date")).alias("em_andamento"),
        )
        .orderBy("person_id", desc("projetos"), asc_nulls_last("domain"))
    )


def filter_projects_by_stack(
    projects: DataFrame, terms: Sequence[str] = CORE_STACK
) -> DataFrame:
    """Return the projects whose tech stack contains any of ``terms``.

    This is a case-insensitive substring match, so ``SQL`` also matches ``SQLite``.
    """
    conditions = (lower("tech_stack").contains(lower(lit(term))) for term in terms)
    return (
        projects.filter(reduce(or_, conditions, lit(False)))
        .selectExpr("person_id", "id AS project_id", "title")
        .orderBy("person_id", "title", "project_id")
    )


def stack_usage_by_domain(projects: DataFrame) -> DataFrame:
    """Count projects and people per domain and technology, with the share of domain projects."""
    usage = (
        _explode_technologies(projects)
        .groupBy("domain", "technology")
        .agg(count("*").alias("projects"), count_distinct("person_id").alias("people"))
    )
    totals = projects.groupBy(col("domain").alias("of_domain")).agg(
        count("*").alias("total")
    )
    return usage.join(totals, expr("domain <=> of_domain")).selectExpr(
        "domain", "technology", "projects", "people", "projects / total AS share"
    )


def skills_backed_by_projects(
    skills: DataFrame, projects: DataFrame, as_of: date
) -> DataFrame:
    """For each claimed skill, count the person's projects that list it and the days they cover.

    Projects are pre-aggregated by start date, which limits each window partition to one row per
    calendar day. Each row adds only the days after the latest preceding end date, so overlapping
    intervals are counted once.
    """
    intervals = (
        _explode_technologies(projects)
        .groupBy("person_id", col("technology").alias("skill"), "start_date")
        .agg(
            count("*").alias("projects"),
            F.max(coalesce("end_date", lit(as_of))).alias("end_date"),
        )
    )
    preceding_window = (
        Window.partitionBy("person_id", "skill")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    skill_usage = (
        intervals.withColumn(
            "new_from", greatest("start_date", F.max("end_date").over(preceding_window))
        )
        .groupBy("person_id", "skill")
        .agg(
            F.sum("projects").alias("projects"),
            expr("sum(greatest(datediff(end_date, new_from), 0))").alias("days_used"),
        )
    )
    return (
        _with_skill_tag(skills)
        .groupBy("person_id", "skill")
        .agg(F.max("years").alias("claimed_years"))
        .join(skill_usage, ["person_id", "skill"], "left")
        .fillna(0, ["projects", "days_used"])
    )


def _with_skill_tag(skills: DataFrame) -> DataFrame:
    return skills.withColumn("skill", text.tag(col("name"))).filter("skill != ''")


def _explode_technologies(projects: DataFrame) -> DataFrame:
    return projects.withColumn(
        "technology", explode(text.parse_tags(col("tech_stack")))
    )
