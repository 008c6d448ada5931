import numpy as np
import pyarrow as pa
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cohortloom.llm.frames import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)

FOOTER = generate_text(20, 6)
QUESTION = generate_text(21, 25)
FIXTURE_DOCS = [
    (1, f"{generate_text(1, 90)}\n{FOOTER}"),
    (2, f"{generate_text(2, 90)}\n{FOOTER}"),
    (3, "1234 5678"),
    (4, generate_text(4, 3000)),
    (5, generate_text(4, 3001)),
    (6, f"{generate_text(6, 40)} {QUESTION}"),
]


def write_tables(spark, folder, rows) -> str:
    docs = documents(
        spark, [(*row, None if row[0] == 2 else "aa") for row in rows], "lang string"
    )
    extra_columns = {
        "n_chars": length("text"),
        "score": lit("mine"),
        "n_dropped": lit("mine"),
    }
    docs.withColumns(extra_columns).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame([(1, QUESTION)], ["item_id", "text"])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_transforms_documents_and_preserves_schema(
    spark, tmp_path, subwords
):
    folder = write_tables(spark, tmp_path, FIXTURE_DOCS + make_edge_case_rows())
    docs, ids_per_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        ids_per_stage.append(
            sorted(
                doc_id
                for (doc_id,) in collect_row_counts(
                    docs.filter("doc_id BETWEEN 1 AND 6"), "doc_id"
                )
            )
        )
    assert ids_per_stage == [[1, 2, 4, 5, 6], [1, 2, 4, 5, 6], [1, 2, 4, 6], [1, 2, 4]]
    text = generate_text(2, 90)
    deduplicated = collect_row_counts(
        docs.filter("doc_id = 2"), "text", "n_chars", "score"
    )
    assert deduplicated == {(text, len(text), "mine"): 1}

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in docs.collect()}
    (ids,) = (np.frombuffer(chunk.ids, "<u4") for chunk in chunks if chunk.doc_id == 2)
    assert ids.tolist() == subwords.encode(pa.array([text]), end_id=1)[0].tolist()


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
