import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from cohortloom.llm import queries
from cohortloom.llm.attention import STRIDE, AttentionModel, TokenBlocks
from cohortloom.llm.frames import select_keyed_texts
from cohortloom.llm.lm_scoring import TokenizedCorpus, score_documents
from cohortloom.llm.tasks import lengths_to_offsets
from cohortloom.llm.token_classes import NUM_CONTEXTS, cluster_ids, count_contexts
from cohortloom.llm.word_scores import compute_unigram_scores
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)

END_TOKEN_ID = 90


@pytest.fixture
def model() -> AttentionModel:
    rng = np.random.default_rng(1)
    model = AttentionModel(rng.integers(0, 50, (END_TOKEN_ID + 1, NUM_CONTEXTS)) ** 3)
    model.weights = model.weights + rng.normal(0, 0.4, len(model.weights))
    return model


def make_token_sequences(*lengths: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.array(lengths))
    ids = np.random.default_rng(2).integers(0, END_TOKEN_ID, offsets[-1])
    ids[offsets[1:] - 1] = END_TOKEN_ID
    return ids, offsets


def next_token_probabilities(model: AttentionModel, prefix: list[int]) -> np.ndarray:
    """Compute a reference forward pass for one position, without blocks, batching or masking."""
    params = model._parts()
    context = ([END_TOKEN_ID] * (STRIDE + 1) + prefix)[len(prefix) // STRIDE * STRIDE :]
    keys = params["embeddings"][context[::-1]]
    attention = np.exp2(
        keys @ (keys[0] @ params["query_key"]) + params["by_distance"][: len(keys)]
    )
    hidden = keys[0] + attention @ keys @ params["value"] / attention.sum()
    exp_logits = np.exp2(np.append(hidden, 1) @ params["output"])
    return (exp_logits / exp_logits.sum())[model._class_of] * 10**model._within_class


def test_windows_score_each_token_once_with_causal_context(model):
    ids, offsets = make_token_sequences(1, STRIDE, STRIDE + 1, 6000, 3)
    expected = [
        sum(
            math.log10(next_token_probabilities(model, tokens[:pos])[tokens[pos]])
            for pos in range(len(tokens))
        )
        for tokens in map(np.ndarray.tolist, np.split(ids, offsets[1:-1]))
    ]
    assert model.log10_probabilities(ids, offsets) == pytest.approx(expected)
    assert next_token_probabilities(model, [3, 4]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    ids, offsets = make_token_sequences(30, 1, 12)
    weight_indices, gradient = model.gradient(
        next(TokenBlocks.of(ids, offsets, END_TOKEN_ID).steps())
    )

    def perturbed_loss(index: int, delta: float) -> float:
        model.weights[index] += delta
        loss = -model.log10_probabilities(ids, offsets).sum() * math.log2(10)
        model.weights[index] -= delta
        return loss

    numerical_gradient = [
        (perturbed_loss(index, 1e-5) - perturbed_loss(index, -1e-5)) / 2e-5
        for index in weight_indices
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_first_token_uses_end_token_as_context():
    counts = np.zeros((END_TOKEN_ID + 1, NUM_CONTEXTS))
    count_contexts(counts, np.array([5, 40, END_TOKEN_ID, 5, END_TOKEN_ID], np.uint8))
    actual = {tuple(cell): counts[tuple(cell)] for cell in np.argwhere(counts).tolist()}
    assert actual == {
        (5, END_TOKEN_ID % NUM_CONTEXTS): 2,
        (40, 5): 1,
        (END_TOKEN_ID, 40 % NUM_CONTEXTS): 1,
        (END_TOKEN_ID, 5): 1,
    }


def test_clusters_tokens_by_context_not_frequency():
    counts = np.array([[100, 0], [0, 60], [0, 30], [4, 0], [0, 3], [0, 0]])
    first, second, *others = cluster_ids(counts, classes=2)[:5]
    assert first != second and others == [second, first, second]


def expected_base_scores(rows: list[tuple]) -> dict:
    def tokenize(text):
        return [*map(bytes.lower, split_words(text)), None]

    counts = Counter(
        token
        for _, text, is_training in rows
        if is_training
        for token in tokenize(text)
    )
    denominator = counts.total() + len(counts) + 1
    return {
        text: (
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
            ),
        )
        for _, text, _ in rows
    }


BASE_SCORE_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score"


def test_handles_edge_case_rows(spark, subwords):
    rows = [
        (*row, [True, False, None][i % 3])
        for i, row in enumerate(make_edge_case_rows())
    ]
    scored_df = score_documents(
        documents(spark, rows, "use boolean"), col("use"), subwords
    )
    actual = collect_row_counts(scored_df, "text", "score", *BASE_SCORE_COLUMNS)
    expected = expected_base_scores(rows)
    assert actual.total() == len(rows)
    for text, score, *base_scores in actual:
        assert -math.inf < score < 0 and tuple(base_scores) == expected[text]


def test_rare_words_scored_via_join_match_reference(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200).title(), doc_id % 3 > 0)
        for doc_id in range(9)
    ]
    texts_df = select_keyed_texts(
        spark.createDataFrame(rows, ["doc_id", "text", "training"]), "training"
    )
    actual = {
        row.id: tuple(row[name] for name in BASE_SCORE_COLUMNS)
        for row in compute_unigram_scores(texts_df, 5).collect()
    }
    assert actual == {
        doc_id: expected_base_scores(rows)[text] for doc_id, text, _ in rows
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "kaki kumo")]], ids=["no rows", "no training"]
)
def test_handles_empty_training_set(spark, subwords, rows):
    scored_df = score_documents(documents(spark, rows), lit(False), subwords)
    assert collect_row_counts(scored_df, *BASE_SCORE_COLUMNS) == Counter(
        (3, 0, 0, 0.0) for _ in rows
    )


def test_held_out_score_exceeds_scrambled_and_untrained_baselines(
    spark, sample_dir, subwords
):
    docs = queries.read_table(spark, sample_dir, "documents")
    corpus = TokenizedCorpus(
        select_keyed_texts(docs, expr("doc_id >= 100 AS training")), subwords
    )
    texts = [row.text for row in docs.filter("doc_id < 100").collect()]
    # Id 0 holds the original texts; id 1 holds copies with deliberately shuffled characters.
    rows = [(0, text) for text in texts]
    rows += [(1, "".join(random.Random(1).sample(text, len(text)))) for text in texts]
    held_out_corpus = TokenizedCorpus(
        select_keyed_texts(documents(spark, rows), expr("false AS training")), subwords
    )

    def mean_subword_scores(model: AttentionModel) -> dict[int, float]:
        mean_score = expr("sum(score) / sum(n_subwords)")
        return dict(
            held_out_corpus.score(model).groupBy("id").agg(mean_score).collect()
        )

    trained_scores = mean_subword_scores(corpus.train())
    untrained_scores = mean_subword_scores(AttentionModel(corpus._id_counts()))
    assert trained_scores[0] > untrained_scores[0] + 0.4
    assert trained_scores[0] > trained_scores[1] + 0.5
