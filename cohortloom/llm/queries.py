"""Named queries that run the corpus operators on a folder of tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    substr,
    trim,
)

from cohortloom.llm import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    sharding,
    simhash,
    substring_dedup,
    url_filter,
)
from cohortloom.llm.frames import text_or_empty
from cohortloom.llm.neighbours import PermutationIndex
from cohortloom.llm.subwords import SubwordTokenizer
from cohortloom.llm.url_filter import ALLOW, BLOCK, Rule
from cohortloom.sources.scratch import new_scratch_path

# The end-of-document token id used in training sequences.
END_ID = 1

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one of ``num_folds`` folds held out from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on a labelled 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(4))
    language_models = language_id.train_language_models(docs.filter("NOT held_out"))
    predictions = language_id.identify_languages(docs, language_models)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under two models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(7))
    scored = lm_scoring.score_documents(
        docs, ~col("held_out"), SubwordTokenizer(tokenizer)
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "n_subwords"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and duplicate line counts, and a digest of the remaining text."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.split_into_chunks(docs, SubwordTokenizer(tokenizer), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, and return the shard assignments."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(
        docs, output_dir or new_scratch_path(spark, "shards")
    )
    return sharded_docs.select(
        "doc_id",
        sharding.text_bytes().alias("n_bytes"),
        "shard",
        substr(F.bin("shard"), lit(2)).alias("hash_prefix"),
        "depth",
        "shard_bytes",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduplicated = substring_dedup.drop_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of three.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "item_ids", "matched_words")
