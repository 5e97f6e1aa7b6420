"""Counts and ratios that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.corpus import text_or_empty
from lendscope.llm.expressions import let, with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text, all of them 0 for a null or empty one.

    * ``n_words``: runs without ASCII white space; ``word_chars``: the code points in them
    * ``n_symbols``: the characters ``#*$%&|<>``; ``n_capitals``: A-Z; ``n_exclamations``: ``!``
    * ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line
    * ``n_repeat_words``: words in any window of three words that the text has more than once
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def counts(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(column.cast("long").alias(name) for name, column in columns.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return with_struct_fields(
        docs, let(words, lambda words: let(lines, lambda lines: counts(words, lines)))
    )


def text_metrics() -> dict[str, Column]:
    """What rules may test, by name: the size of a text, and its counts in relation to that. None is ever null."""

    def ratio(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(whole, F.lit(1))

    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by a 64-bit hash makes equal ones neighbours, so a long text costs O(n log n)."""

    def window(word: Column, start: Column) -> Column:
        following = (words[start + step] for step in range(1, _WINDOW_WORDS))
        return F.struct(
            F.xxhash64(word, *following).alias("hash"), start.alias("start")
        )

    def repeated(in_order: Column) -> Column:
        def equals_neighbour(own: Column, place: Column) -> Column:
            before = F.get(in_order, place - 1)
            after = F.get(in_order, place + 1)
            return (own["hash"] == before["hash"]) | (own["hash"] == after["hash"])

        return F.filter(in_order, equals_neighbour)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    starts = let(F.sort_array(F.transform(first_words, window)), repeated)["start"]
    covered = F.transform(
        starts, lambda start: F.array(*(start + step for step in range(_WINDOW_WORDS)))
    )
    return F.size(F.array_distinct(F.flatten(covered)))
