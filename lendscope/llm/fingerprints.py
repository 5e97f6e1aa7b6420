"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing subtrees locate edits.

The leaves are the SHA-256 hashes of clauses. The levels above are paragraphs (lines), sections and the root, and each
node hashes its children. A section ends at an empty line or at a paragraph whose hash is below a threshold. This is
content-defined chunking, so inserting a paragraph does not shift other sections. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.corpus import text_or_empty
from lendscope.llm.expressions import let, with_struct_fields

# Matches a single space after a punctuation mark. Nothing else is dropped, so the split is reversible.
_CLAUSE_SPLIT_PATTERN = " (?<=[.,;:!?] )"
# One in eight hex digests sorts before this value.
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` (the root hash in hex) and ``tree`` to every row. Null text is treated as an empty string."""

    def build_fields(tree: Column) -> Column:
        return F.struct(tree["hash"].alias("fingerprint"), tree.alias("tree"))

    fields = let(merkle_tree(text_or_empty()), build_fields)
    return with_struct_fields(docs, fields)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text: (hash, sections: [(hash, first, paragraphs: [(hash, clauses: [hash])])]).

    ``first`` is the zero-based index of the section's first paragraph in the text.
    """

    def build_paragraph(line: Column) -> Column:
        return _build_node(
            "clauses",
            F.transform(
                F.split(line, _CLAUSE_SPLIT_PATTERN), lambda clause: F.sha2(clause, 256)
            ),
        )

    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), build_paragraph
    )
    return _build_node("sections", let(paragraphs, _split_sections))


def dice_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two trees' distinct leaf and root hashes. Only equal texts score 1."""

    def get_hashes(tree: Column) -> Column:
        leaves = F.flatten(F.flatten(tree["sections"]["paragraphs"])["clauses"])
        return F.array_distinct(F.array_append(leaves, tree["hash"]))

    def dice(left: Column, right: Column) -> Column:
        return (
            2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
        )

    return let(
        let(left_tree, get_hashes),
        lambda left: let(let(right_tree, get_hashes), lambda right: dice(left, right)),
    )


def find_edited_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return (doc_id, paragraph) for paragraphs in ``after`` that are missing from the same document in ``before``.

    Both inputs come from ``fingerprint``; the text itself is not needed. Anti joins on the hashes prune unchanged
    documents first, then unchanged sections. All paragraphs of a new document are returned.
    """

    def explode_sections(docs: DataFrame) -> DataFrame:
        return docs.select("doc_id", F.inline("tree.sections"))

    def explode_paragraphs(sections: DataFrame) -> DataFrame:
        return sections.select(
            "doc_id", "first", F.posexplode("paragraphs.hash").alias("place", "hash")
        )

    new = explode_sections(after.join(before, ["doc_id", "fingerprint"], "left_anti"))
    old = explode_sections(before.join(after, ["doc_id", "fingerprint"], "left_anti"))
    join_keys = ["doc_id", "hash"]
    edited = explode_paragraphs(new.join(old, join_keys, "left_anti")).join(
        explode_paragraphs(old), join_keys, "left_anti"
    )
    return edited.select("doc_id", (F.col("first") + F.col("place")).alias("paragraph"))


def _split_sections(paragraphs: Column) -> Column:
    empty_line_hash = _hash_children("clauses", F.array(F.sha2(F.lit(""), 256)))

    def is_section_end(end: Column) -> Column:
        last_hash = paragraphs[end - 1]["hash"]
        return (
            (end == F.size(paragraphs))
            | (last_hash < _SECTION_BOUNDARY_THRESHOLD)
            | (last_hash == empty_line_hash)
        )

    def build_sections(ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            section_paragraphs = F.transform(
                F.sequence(start, end - 1), lambda i: paragraphs[i]
            )
            return _build_node("paragraphs", section_paragraphs, start.alias("first"))

        return F.transform(ends, build_section)

    return let(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end),
        build_sections,
    )


def _build_node(child_type: str, children: Column, *fields: Column) -> Column:
    def build_struct(children: Column) -> Column:
        hashes = children if child_type == "clauses" else children["hash"]
        return F.struct(
            _hash_children(child_type, hashes).alias("hash"),
            *fields,
            children.alias(child_type),
        )

    return let(children, build_struct)


def _hash_children(child_type: str, hashes: Column) -> Column:
    """Hash the child hashes, prefixed with a ``child_type`` line for domain separation between tree levels."""
    return F.sha2(F.concat_ws("\n", F.lit(child_type), hashes), 256)
