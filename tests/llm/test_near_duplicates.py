from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from lendscope.llm.components import connected_components
from lendscope.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lendscope.llm.weighted_minhash import weighted_samples
from lendscope.session import create_small_dataframe
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    make_docs_with_invalid_rows,
    words,
)


def reference_connected_components(node_ids, edges) -> dict:
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(members) for node_id, members in components.items()}


def brute_force_clusters(texts: dict) -> dict:
    shingle_counts = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingle_counts[doc_id] = Counter(
            b" ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 0.5 + 0.5 * math.log(len(texts) / n) / math.log(len(texts))
        for shingle, n in doc_freq.items()
    }
    weights = {
        doc_id: {key: (1 + math.log(n)) * idf[key] for key, n in counts.items()}
        for doc_id, counts in shingle_counts.items()
    }
    total_weights = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }

    def weighted_jaccard(left: int, right: int) -> float:
        intersection = sum(
            min(weights[left][key], weights[right][key])
            for key in weights[left].keys() & weights[right].keys()
        )
        return intersection / (
            total_weights[left] + total_weights[right] - intersection
        )

    return reference_connected_components(
        texts,
        (pair for pair in combinations(texts, 2) if weighted_jaccard(*pair) >= 0.8),
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    """Generate near-duplicates: pairs, a chain of small edits, and a large group straddling the similarity threshold."""
    rng = random.Random(5)

    def mutate(original: list[str], n_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(original)), n_edits)
        return [
            rng.choice(["new", "other"]) if i in edit_positions else word
            for i, word in enumerate(original)
        ]

    synthetic_docs = [words(rng, rng.randint(30, 200)) for _ in range(60)] + [
        words(rng, 20_000),
        words(rng, 8) * 40,
    ]
    synthetic_docs += [
        mutate(original, rng.randint(0, 5)) for original in synthetic_docs[20:]
    ]
    synthetic_docs.append(words(rng, 120))
    for _ in range(25):
        synthetic_docs.append(mutate(synthetic_docs[-1], 1))
    variants = [words(rng, 100)]
    for _ in range(150):
        variants.append(
            mutate(
                rng.choice([variants[0], variants[0], rng.choice(variants)]),
                rng.randint(0, 3),
            )
        )
    corpus = [" ".join(tokens) for tokens in synthetic_docs + variants]
    corpus += [
        None,
        "",
        " \n",
        "two words",
        "Two\twords ",
        "two other words",
        corpus[0].replace(" ", "\n"),
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus))


def test_clusters_match_brute_force_with_split_groups_and_hot_shingles(
    strained_spark, texts
):
    clusters_df = cluster_near_duplicates(
        make_docs_with_invalid_rows(strained_spark, texts), part_bytes=16_000
    )
    assert {
        doc_id: row["class_id"] for doc_id, row in collect_by_id(clusters_df).items()
    } == brute_force_clusters(texts)


def test_keeps_lowest_doc_id_in_each_cluster(spark, texts):
    deduplicated = collect_by_id(
        drop_near_duplicates(make_docs_with_invalid_rows(spark, texts))
    )
    assert deduplicated.keys() == set(brute_force_clusters(texts).values())
    assert all(row["text"] == texts[doc_id] for doc_id, row in deduplicated.items())
    assert_columns_preserved(deduplicated.values())


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    left_weights = rng.lognormal(0, 1, 60)
    right_weights = left_weights * rng.lognormal(0, 0.5, 60)
    keys = np.r_[0:55, 5:60]
    signatures = weighted_samples(
        keys, np.r_[left_weights[:55], right_weights[5:]], np.array([0, 55, 110]), 4000
    )
    left_weights[55:] = right_weights[:5] = 0
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (600, 600),
        (500, 200),
    ]
    expected = reference_connected_components(
        {node_id for edge in edges for node_id in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "one long, other long"), n_tasks=2
    )
    assert dict(components_df.collect()) == {
        node_id: root_id for node_id, root_id in expected.items() if node_id != root_id
    }


def test_rejects_invalid_similarity_config():
    for kwargs in ({"threshold": 0}, {"idf_floor": 2}, {"n_bands": 0}):
        with pytest.raises(ValueError):
            SimilarityConfig(**kwargs)
