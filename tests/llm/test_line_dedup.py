import random
from collections import Counter

import pytest

from cohortloom.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    collect_row_counts,
)

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def brute_force_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    first_doc_by_line, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_by_line.setdefault(normalize(x), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def make_rows_with_shared_lines(num_rows: int) -> list[tuple]:
    rng = random.Random(3)
    line_pool = [generate_text(seed, 3) for seed in range(num_rows)]
    line_pool += [
        "",
        "nine char",
        "ten chars!",
        "\tTEN CHARS! \r",
        "é" * 9,
        "é" * 10,
        "É" * 10,
    ]
    return [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(num_rows)
    ]


def test_matches_brute_force_with_edge_case_rows(spark):
    rows = (
        make_rows_with_shared_lines(60)
        + make_edge_case_rows()
        + [(70, "a line said twice\n" * 2)]
    )
    assert collect_row_counts(
        drop_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_handles_empty_table(spark):
    assert (
        drop_repeated_lines(documents(spark, [])).select(*RESULT_COLUMNS).count() == 0
    )


def test_incremental_jobs_resume_from_persisted_runs(spark, tmp_path):
    rows = make_rows_with_shared_lines(50)
    actual = Counter()
    (tmp_path / "run-0-9-2-2-1").mkdir()

    def run_job(start: int) -> Counter:
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2)
        docs = documents(spark, rows[start : start + 10])
        return collect_row_counts(
            drop_repeated_lines(docs, index, batches=1), *RESULT_COLUMNS
        )

    for start in range(0, 50, 10):
        actual += run_job(start)
    assert actual == brute_force_dedup(rows)
    reopened_index = LineIndex(spark, str(tmp_path))
    assert [(run.first, run.last, run.level) for run in reopened_index.runs] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert run_job(20) <= actual

    first_run_df = reopened_index._read(reopened_index.runs[0])
    joined_df = first_run_df.join(
        reopened_index._read(reopened_index.runs[1]).hint("merge"),
        ["high", "low"],
        "left_anti",
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_rejects_fanout_of_one(spark, tmp_path):
    with pytest.raises(ValueError):
        LineIndex(spark, str(tmp_path), fanout=1)
