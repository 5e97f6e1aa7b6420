"""Tests for the quality classifier and quality rules, evaluated on held-out documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.corpus import sample_labelled_documents
from lendscope.llm.decision_list import Condition, Rule, learn_rules
from lendscope.llm.factorisation_machine import FactorisationMachine, SparseRows
from lendscope.llm.quality_classifier import QualityClassifier
from lendscope.llm.quality_rules import apply_rules, fit_rules
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    make_junk_text,
    make_labelled_texts,
    labels,
    make_prose,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records

HOLDOUT_TEXTS = make_labelled_texts(200, seed=2)


@pytest.fixture(scope="module")
def training(spark):
    """Return training documents and noisy labels: one in 25 is flipped and a few are null, duplicated or orphaned."""
    rows = make_labelled_texts(400, seed=1)
    docs = documents(
        spark, [*(row[:2] for row in rows), rows[0][:2], (None, "no id"), (500, None)]
    )
    noisy_labels = [(doc_id, label ^ (doc_id % 25 == 7)) for doc_id, _, label in rows]
    return with_conflicting_columns(docs), labels(
        spark,
        [*noisy_labels, noisy_labels[0], (None, 1), (1, None), (500, 0), (900, 1)],
    )


@pytest.fixture(scope="module")
def classifier(training) -> QualityClassifier:
    return QualityClassifier.fit(*training)


def test_classifier_is_accurate_on_holdout_set(spark, classifier):
    accepted = collect_by_id(
        classifier.keep(documents(spark, (row[:2] for row in HOLDOUT_TEXTS)), 0.7)
    )
    assert (
        np.mean([(doc_id in accepted) == label for doc_id, _, label in HOLDOUT_TEXTS])
        >= 0.98
    )


def test_every_row_gets_a_score_that_depends_only_on_its_text(spark, classifier):
    texts = [*make_edge_case_texts(50), "", "word", make_prose(random.Random(0), 8000)]
    rows = [*enumerate(texts), *((None, text) for text in texts), (1000, None)]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("replaced")
    )
    scored = collect_records(classifier.score(docs))
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert len({(row["text"] or "", row["score"]) for row in scored}) == len(set(texts))
    assert_columns_preserved(scored)


def test_classifier_learns_word_and_metadata_interactions(spark):
    """The label is the XOR of word and source, which a model cannot learn without feature interactions."""
    docs = documents(spark, [(n, ["red", "tan"][n // 2 % 2]) for n in range(200)])
    docs = docs.withColumn("source", F.col("doc_id") % 2)
    expected = {n: (n ^ n // 2) % 2 for n in range(200)}
    scored = collect_by_id(
        QualityClassifier.fit(docs, labels(spark, expected.items()), ["source"]).score(
            docs
        )
    )
    assert {doc_id: round(row["score"]) for doc_id, row in scored.items()} == expected


def test_training_without_labels_rejects_no_documents(spark):
    docs = documents(spark, (row[:2] for row in HOLDOUT_TEXTS[:20]))
    classifier = QualityClassifier.fit(docs, labels(spark, []))
    assert {row.score for row in classifier.score(docs).collect()} == {0.5}
    assert classifier.keep(docs, 0.7).count() == 20
    assert fit_rules(docs, labels(spark, [])) == ()


def test_labelled_sample_respects_max_rows(training):
    assert len(collect_by_id(sample_labelled_documents(*training, max_rows=30))) == 30


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(0, 0.3, 20), rng.normal(0, 0.3, (4, 20)))
    features = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    pairs = combinations(zip(features, values), 2)
    logit = model.weights[features] @ values
    logit += sum(
        model.factors[:, i] @ model.factors[:, j] * x * y for (i, x), (j, y) in pairs
    )
    [probability] = model.probabilities(SparseRows(np.array([9]), features, values))
    assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def compute_expected_counts(text: str | None) -> dict:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(map(data.count, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 50 or 2 * n_repeated > len(words),
    }


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(3)
    half_repeated = " ".join(["x"] * 25 + [str(n) for n in range(25)])
    texts = [
        *make_edge_case_texts(300),
        *(make_junk_text(rng) for _ in range(20)),
        make_prose(rng, 8000),
        None,
    ]
    texts += ["a a a", "a a a a", "a\n \n \na\na "]
    rows = [
        *enumerate([*texts, half_repeated, f"x {half_repeated}"]),
        (None, "no id"),
        (0, texts[0]),
    ]
    result = collect_records(
        apply_rules(
            with_conflicting_columns(documents(spark, rows)).withColumn(
                "N_Words", F.lit(-1)
            ),
            (),
        )
    )
    assert len(result) == len(rows)
    for row in result:
        expected = compute_expected_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] != row["base_failed"]
    assert_columns_preserved(result)


def test_learned_rules_are_accurate_on_holdout_set_without_python_udfs(spark, training):
    rules = fit_rules(*training)
    result_df = apply_rules(documents(spark, (row[:2] for row in HOLDOUT_TEXTS)), rules)
    rows_by_id = collect_by_id(result_df)
    assert 1 <= len(rules) <= 4
    assert (
        np.mean(
            [rows_by_id[doc_id]["kept"] == label for doc_id, _, label in HOLDOUT_TEXTS]
        )
        >= 0.98
    )
    plan = get_physical_plan(result_df.filter("kept"))
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count("sort_array") == 1
    )


def test_rejected_by_reports_first_matching_rule(spark):
    over_55_words, over_65_words = (
        Rule((Condition("n_words", True, threshold),), 0, 0)
        for threshold in (55.0, 65.0)
    )
    docs = documents(
        spark, [(n, " ".join(map(str, range(n)))) for n in (10, 50, 60, 70)]
    )
    result_df = apply_rules(docs, [over_65_words, over_55_words]).select(
        "doc_id", "kept", "rejected_by"
    )
    assert sorted(result_df.collect()) == [
        (10, False, None),
        (50, True, None),
        (60, False, "n_words > 55.0"),
        (70, False, "n_words > 65.0"),
    ]


def test_sequential_covering_finds_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = dict(zip(["a", "b", "c", "noise"], rng.random((4, 6000))))
    target = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_rules(features, target ^ (rng.random(6000) < 0.02))
    learned_conditions = {
        frozenset((c.measure, c.above, round(c.threshold, 1)) for c in rule.conditions)
        for rule in rules[:2]
    }
    assert learned_conditions == {
        frozenset({("a", True, 0.6), ("b", False, 0.5)}),
        frozenset({("c", True, 0.9)}),
    }
    assert sum(rule.n_matched for rule in rules[2:]) < 10


@pytest.mark.parametrize("wanted", [[], [False] * 9, [True] * 9, [True, False] * 5])
def test_no_rules_are_learned_from_constant_feature(wanted):
    assert learn_rules({"a": np.ones(len(wanted))}, np.array(wanted, bool)) == ()
