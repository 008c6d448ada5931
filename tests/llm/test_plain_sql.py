import duckdb
import pytest

from cohortloom.llm import plain_sql, queries


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "url_verdicts", "deduplicated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(plain_sql, name.upper()))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())
