from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.language_model import TrainingConfig, _TrainingGrid, train
from lendscope.llm.perplexity import score_documents
from lendscope.llm.seating import PitmanYor
from tests.llm.support import (
    WORDS,
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_docs_with_invalid_rows,
    words,
)

END_TOKEN = None


def reference_tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def make_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a Markov chain in which each word has two likely successors."""
    word_ids = [rng.randrange(80)]
    for _ in range(n_words - 1):
        word_ids.append(
            (3 * word_ids[-1] + rng.randrange(2)) % 80
            if rng.random() < 0.9
            else rng.randrange(80)
        )
    return " ".join(WORDS[word_id] for word_id in word_ids)


@pytest.fixture(scope="module")
def training_texts() -> dict:
    rng = random.Random(6)
    synthetic_texts = [make_markov_text(rng, 200) for _ in range(60)] + [
        make_markov_text(rng, 30_000),
        "again " * 2000,
        " ".join(words(rng, 500)),
    ]
    return dict(enumerate([*synthetic_texts, *make_edge_case_texts(40), None, ""]))


@pytest.fixture(scope="module")
def model(spark, training_texts):
    config = TrainingConfig(
        PitmanYor(0.5, 2.0), burn_in=1, n_samples=2, broadcast_entries=100
    )
    return train(
        make_docs_with_invalid_rows(spark, training_texts), config, part_bytes=30_000
    )


def test_token_counts_and_baseline_scores_match_brute_force(
    spark, model, training_texts
):
    counts = Counter(
        token for text in training_texts.values() for token in reference_tokenize(text)
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    texts = training_texts | {-1: "never seen TA", -2: "É é"}
    scores = collect_by_id(
        score_documents(
            make_docs_with_invalid_rows(spark, texts), model, part_bytes=5_000
        )
    )
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_freqs, row = [
            counts[token] for token in reference_tokenize(text)
        ], scores[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_freqs),
            np.count_nonzero(token_freqs),
        )
        expected_base_score = sum(
            math.log10((n + 0.1) / (model.n_tokens + 0.1 * (len(counts) + 1)))
            for n in token_freqs
        )
        assert row["base_score"] == pytest.approx(expected_base_score, rel=1e-10)
        assert row["score"] < 0 and row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / len(token_freqs))
        )


def test_held_out_perplexity_matches_source_and_shuffled_text_scores_below_baseline(
    spark, model
):
    rng = random.Random(7)
    text = make_markov_text(rng, 5000)
    scores = collect_by_id(
        score_documents(
            documents(
                spark, [(1, text), (2, " ".join(rng.sample(text.split(), 5000)))]
            ),
            model,
        )
    )
    p_likely, p_unlikely = 0.45 + 0.1 / 80, 0.1 / 80
    source_perplexity = math.exp(
        -2 * p_likely * math.log(p_likely) - 78 * p_unlikely * math.log(p_unlikely)
    )
    assert scores[1]["perplexity"] == pytest.approx(source_perplexity, rel=0.1)
    assert (
        scores[2]["score"]
        < scores[2]["base_score"]
        == pytest.approx(scores[1]["base_score"])
    )


def test_scores_match_predictive_formula_when_seating_is_deterministic(spark):
    """No training token repeats, so each customer in the Chinese restaurant process has its own table."""
    config = TrainingConfig(
        PitmanYor(0.7, 3.0),
        PitmanYor(0.4, 2.0),
        burn_in=0,
        n_samples=1,
        broadcast_entries=1,
    )
    bigrams = list(pairwise([END_TOKEN, *reference_tokenize("a b c")]))

    def predictive_probability(context: bytes | None, token: bytes | None) -> float:
        vocab = [token for _, token in bigrams]
        unigram_prob = ((token in vocab) * (1 - 0.4) + (2 + 0.4 * 4) / 5) / (2 + 4)
        return (
            (((context, token) in bigrams) * (1 - 0.7) + (3 + 0.7) * unigram_prob)
            / (3 + 1)
            if context in vocab
            else unigram_prob
        )

    for context in (END_TOKEN, b"a", b"x"):
        assert sum(
            predictive_probability(context, token)
            for token in reference_tokenize("a b c x")
        ) == pytest.approx(1)
    texts = dict(enumerate(["a b c", "c b a", "a x b", "x y", ""]))
    scores = collect_by_id(
        score_documents(
            documents(spark, texts.items()),
            train(documents(spark, [(1, "a b c")]), config),
        )
    )
    for doc_id, text in texts.items():
        expected = sum(
            math.log10(predictive_probability(*bigram))
            for bigram in pairwise([END_TOKEN, *reference_tokenize(text)])
        )
        assert scores[doc_id]["score"] == pytest.approx(expected, rel=1e-5)


def test_incremental_merge_produces_same_tile_counts(monkeypatch, training_texts):
    grid = _TrainingGrid(TrainingConfig(), side=1)
    texts = [text or "" for text in training_texts.values()]
    doc_batches = [pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts]
    count_tables = [
        pa.Table.from_batches([batch]) for batch in grid.count_pairs(iter(doc_batches))
    ]
    expected = list(grid.open_tile(0, iter(count_tables)))
    monkeypatch.setattr("lendscope.llm.language_model._COUNTS_BEFORE_MERGING", 100)
    assert list(grid.open_tile(0, iter(count_tables))) == expected


def table_count_distribution(
    n_customers: int, discount: float, weight: float
) -> np.ndarray:
    """Compute the exact distribution of the number of tables in the Chinese restaurant process.

    Adds one customer at a time, summing the weights of all seating arrangements by table count.
    """
    log_weights = np.array([-np.inf, 0.0])
    for n_seated in range(1, n_customers):
        log_existing_table = log_weights + np.log(
            n_seated - discount * np.arange(n_seated + 1)
        )
        log_weights = np.logaddexp(
            np.r_[log_existing_table, -np.inf],
            np.r_[-np.inf, log_weights + math.log(weight)],
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize("weight", [0.01, 2.0, 80.0, 5000.0])
@pytest.mark.parametrize("customers", [1, 2, 9, 300, 2000])
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    prior, n_samples = PitmanYor(0.8, 1.0), 5000
    samples = prior.draw_tables(
        np.full(n_samples, customers),
        np.full(n_samples, math.log(weight)),
        np.random.default_rng(0),
    )
    exact_pmf = table_count_distribution(customers, prior.discount, weight)
    table_counts = np.arange(customers + 1)
    mean = exact_pmf @ table_counts
    stddev = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.06 * stddev + (customers > 512))
    assert samples.std() == pytest.approx(stddev, abs=0.06 * stddev + 0.2)
