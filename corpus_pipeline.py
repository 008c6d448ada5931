"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns, regardless of their names. Every stage handles nulls in any
column, duplicate rows, texts of any length and empty input.

    spark-submit corpus_pipeline.py /data/corpus /data/packed
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from cohortloom.llm import decontamination, language_id, line_dedup, packing, simhash
from cohortloom.llm.frames import materialize
from cohortloom.llm.queries import END_ID, read_table
from cohortloom.llm.subwords import SubwordTokenizer
from cohortloom.session import build_session

# A language counts as identified if it is at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as null texts or those without letters.

    The models are trained on the input's non-null labels. If there are none, all rows are dropped.
    """
    predictions_df = language_id.identify_languages(
        _pack_columns(docs), language_id.train_language_models(docs)
    )
    return _unpack_columns(
        predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and update ``n_chars``.

    ``n_chars`` is recomputed only for modified texts. All rows are retained, even if their text
    becomes empty. Null texts remain null.
    """
    deduped_df = line_dedup.drop_repeated_lines(_pack_columns(docs))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, text_length).otherwise(
            col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of near duplicates.

    Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into sequences. A null text yields one end token."""
    chunks_df = packing.pack_documents(docs, SubwordTokenizer(), END_ID)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with operator output."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    def resolve_column(name: str):
        return col(name) if name == "text" else col("others")[name].alias(name)

    return packed_df.select(*map(resolve_column, original_df.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    placed = run(build_session(), arguments.data_dir)
    packing.assemble_sequences(placed, pad_id=0).write.parquet(arguments.output_dir)
