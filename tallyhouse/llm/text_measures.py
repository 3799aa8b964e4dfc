"""Text metrics implemented as built-in Spark expressions.

Words are split on ASCII whitespace. Lines are split on line feeds; those without words are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WORD_PATTERN

_WINDOW_WORDS = 3


def words(text: Column) -> Column:
    """Split text into an array of words, using a single literal delimiter for speed."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def lines(text: Column) -> Column:
    """Split text into an array of lines, dropping those without words."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def duplicate_lines(text: Column) -> Column:
    """Count the lines that duplicate an earlier line."""
    return _evaluate_once(
        lines(text), lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )


def repeated_words(text: Column) -> Column:
    """Count the words covered by any word trigram that occurs more than once."""

    def hash_ngrams(tokens: Column) -> Column:
        first_words = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (_WINDOW_WORDS - 1), F.lit(0))
        )
        offsets = range(1, _WINDOW_WORDS)
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(word, *(tokens[i + n] for n in offsets)),
        )

    def count_covered_words(hashes: Column) -> Column:
        indexed = F.transform(
            hashes, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("i"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _evaluate_once(F.sort_array(indexed), _count_repeated_words)
        )

    return _evaluate_once(_evaluate_once(words(text), hash_ngrams), count_covered_words)


def occurrences(pattern: str) -> Callable[[Column], Column]:
    """Return a metric function that counts the matches of a regular expression."""
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _count_repeated_words(ordered: Column) -> Column:
    """Count the words covered by duplicate n-grams, given n-grams sorted by hash."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["hash"].isin(
            *(F.get(ordered, index + offset)["hash"] for offset in (-1, 1))
        )

    duplicates = F.filter(ordered, is_duplicate)
    positions = F.transform(
        duplicates, lambda ngram: F.sequence(ngram["i"], ngram["i"] + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(F.array_join(words(text), "")),
    "n_symbols": occurrences(r"[#*$%&|<>]"),
    "n_capitals": occurrences(r"\p{Lu}"),
    "n_letterless_words": occurrences(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
    "n_repeat_words": repeated_words,
    "n_lines": lambda text: F.size(lines(text)),
    "n_dup_lines": duplicate_lines,
    "n_bullet_lines": occurrences(r"(?md)^[ \t]*+[-*•]"),
    "n_cut_off_lines": occurrences(r"(?md)(?:\.\.\.|…)[ \t\r]*+$"),
}
