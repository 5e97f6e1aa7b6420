from __future__ import annotations

import random

from pyspark.sql import functions as F

from lendscope.llm.fingerprints import (
    find_edited_paragraphs,
    fingerprint,
    dice_similarity,
    merkle_tree,
)
from lendscope.session import create_small_dataframe
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    merkle_root,
    make_prose,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records

LINES = [
    f"Paragraph {number} starts, goes on. It ends as {number}." for number in range(200)
]


def test_merkle_roots_match_reference_and_are_unique_per_distinct_text(spark):
    texts = [
        *make_edge_case_texts(400),
        None,
        "",
        "\n",
        "a. b",
        "a.  b",
        "a.\nb",
        "a.b",
        "a. ",
        make_prose(random.Random(0), 8000),
    ]
    rows = [*enumerate(texts), (None, "a. b"), (0, texts[0])]
    result_df = fingerprint(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "tree", F.lit("replaced")
        )
    )
    records = collect_records(result_df)
    assert len(records) == len(rows)
    assert [row["fingerprint"] for row in records] == [
        merkle_root(row["text"]) for row in records
    ]
    assert len({row["fingerprint"] for row in records}) == len(
        {text or "" for text in texts}
    )
    assert_columns_preserved(records)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_dice_similarity_decreases_with_edit_size(spark):
    rng = random.Random(1)
    text = make_prose(rng, 80)
    replacement = make_prose(rng, 100)
    pairs = [
        (text, text[:prefix_len] + replacement[: len(text) - prefix_len])
        for prefix_len in (len(text) * n // 4 for n in (4, 3, 2, 1, 0))
    ]
    pairs_df = create_small_dataframe(
        spark, [*pairs, (None, ""), ("a. b.", "b. a.")], "one string, other string"
    )
    trees = (merkle_tree(F.col(name)) for name in pairs_df.columns)
    similarities = [
        value for (value,) in pairs_df.select(dice_similarity(*trees)).collect()
    ]
    assert [round(4 * value) for value in similarities[:5]] == [4, 3, 2, 1, 0]
    assert (similarities[0], similarities[4], similarities[5]) == (
        1,
        0,
        1,
    ) and 0.5 < similarities[6] < 1


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    docs_df = documents(
        spark,
        [(1, "\n".join(LINES)), (2, "\n".join([*LINES[:3], "Inserted.", *LINES[3:]]))],
    )
    old_hashes, new_hashes = (
        {section["hash"] for section in row["tree"]["sections"]}
        for row in collect_by_id(fingerprint(docs_df)).values()
    )
    assert len(old_hashes) > 10 and len(old_hashes ^ new_hashes) <= 3


def test_merkle_tree_diff_finds_edited_paragraphs(spark):
    edited_lines = [
        *LINES[:3],
        "Inserted.",
        *LINES[3:150],
        LINES[150].replace("goes", "went"),
        *LINES[152:],
    ]
    before_df = documents(
        spark, [(1, "\n".join(LINES)), (2, "same"), (3, "gone"), (5, None)]
    )
    after_df = documents(
        spark, [(1, "\n".join(edited_lines)), (2, "same"), (4, "all\nnew"), (5, "")]
    )
    edits_df = find_edited_paragraphs(fingerprint(before_df), fingerprint(after_df))
    assert sorted(edits_df.collect()) == [(1, 3), (1, 151), (4, 0), (4, 1)]
