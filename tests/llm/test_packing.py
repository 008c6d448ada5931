import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm import packing, queries
from cohortloom.llm.subwords import DEFAULT_TOKENIZER_FILE, SubwordTokenizer
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1f",
    "\x00",
    "'s",
    "'",
    "the",
    "é",
    "42",
]
FRAGMENTS += ["!", "😀", "<|endoftext|>", "a" * 14, "b" * 600, "\U000e0fff"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def ids_of(text: str | None, name: str = DEFAULT_TOKENIZER_FILE) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def encode_texts(subwords: SubwordTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = subwords.encode(pa.array(texts, pa.string()), end_id=1)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_token_ids_match_tokenizers_library(subwords, texts):
    assert encode_texts(subwords, texts) == list(map(ids_of, texts))


def test_encodes_with_non_byte_level_vocabulary():
    name = "word_bpe_49k.json"
    texts = [generate_text(1, 20).title(), ""]
    word_tokenizer = SubwordTokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    assert encode_texts(word_tokenizer, texts) == [ids_of(text, name) for text in texts]


@pytest.mark.parametrize(
    "count, sums", [(2, [14, 16]), (3, [8, 11, 11]), (7, [4, 5, 6, 7, 8])]
)
def test_partition_by_differencing_matches_known_sums(count, sums):
    lengths = [8, 7, 6, 5, 4]
    assert (
        sorted(np.bincount(packing.partition_by_differencing(lengths, count), lengths))
        == sums
    )


def test_bin_count_increases_until_all_items_fit():
    assert len(set(packing.pack_into_bins(np.array([8, 7, 6, 5, 4]), capacity=15))) == 3
    with pytest.raises(ValueError):
        packing.pack_into_bins(np.array([16]), capacity=15)


def group_by_sequence(chunks: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert 0 < chunk.length <= capacity - chunk.offset
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_packing_round_trips_edge_case_rows(spark, subwords):
    rows = make_edge_case_rows() + [(i, generate_text(i % 7, i)) for i in range(60)]
    chunks_df = packing.split_into_chunks(
        documents(spark, rows), subwords, end_id=1, capacity=100
    )
    assigned_df = packing.assign_chunks_to_sequences(
        chunks_df, capacity=100, group_size=200
    )
    chunks = assigned_df.collect()
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for token in enumerate(ids)
    )
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    )
    assert actual == expected
    assert all(
        chunk.length == chunk.doc_tokens for chunk in chunks if chunk.doc_tokens <= 100
    )

    sequences = group_by_sequence(chunks, capacity=100)
    for row in packing.assemble_sequences(
        assigned_df, pad_id=9, capacity=100
    ).collect():
        unpadded_ids = b"".join(chunk.ids for chunk in sequences.pop(row.sequence_id))
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert row.ids == unpadded_ids + b"\x09\x00\x00\x00" * padding
    assert not sequences


def test_duplicate_rows_do_not_skew_packing_groups(spark):
    base_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "0L AS start"
    )
    chunks_df = base_df.selectExpr(
        "*", "7L AS length", "7L AS doc_tokens", "'mine' AS count"
    )
    assigned = packing.assign_chunks_to_sequences(
        chunks_df, capacity=100, group_size=100
    ).collect()
    assert len(assigned) == 3000 and {chunk["count"] for chunk in assigned} == {"mine"}
    assert group_by_sequence(assigned, capacity=100)
    assert max(Counter(chunk.sequence_id % 30 for chunk in assigned).values()) <= 200


def test_handles_empty_input(spark, subwords):
    assert packing.pack_documents(documents(spark, []), subwords, end_id=1).count() == 0


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in docs}
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.98 * 2048 * len(group_by_sequence(chunks, capacity=2048))
