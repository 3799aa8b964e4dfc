"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import SCHEMAS
from tests.datasets import create_dataframe

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vä wo xi yo zu".split()
_FUNCTION_WORDS = "the of and to in a is was for on".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key row holder shared digest node leader unit size copies text_hash to_try numbers
    verdict kept score spans content rank lot reported n_words payload precedence group""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words; texts from different seeds share no passages."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


LONG_TEXT = generate_text(9000, 120_000)

# (doc_id, text, source) rows covering nulls, empty and long texts, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b", "a"),
    (9004, "One", "b"),
    (9005, "Ünï 😀 non breaking space İstanbul \x00 漢字かな", "b"),
    (9006, LONG_TEXT, "b"),
    (9007, generate_text(9007, 90), None),
    (9007, generate_text(9007, 90), None),
    (9008, generate_text(9008, 70), "a"),
    (9008, generate_text(9009, 80), "a"),
    (None, generate_text(9010, 100), "a"),
    (None, None, None),
]


def to_document_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Expand (doc_id, text) or (doc_id, text, source) tuples to the full documents schema."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    return [
        (doc_id, text, "en", source, len(text) if text else None)
        for doc_id, text, source in rows_with_source
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame that also has every column in `CONFLICTING_COLUMN_NAMES`."""
    df = create_dataframe(spark, to_document_rows(rows), SCHEMAS["documents"])
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset for unordered comparison; `columns` selects from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))
