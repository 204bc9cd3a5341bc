"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İstanbul ǅ ß ΣΑΣ 😀 e\u0301 \u00a0x\u2028y ٣½ 漢字",
    "a\x00b \x01 c\x1c d\x85 #*$%&|<>",
    "<|endoftext|> it's 12345  we'll \r\n\n  ",
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "found",
        "key",
        "count",
        "start",
        "place",
        "line",
        "lines",
        "first",
    ),
    *(
        "size",
        "block",
        "position",
        "name",
        "fingerprint",
        "spans",
        "scans",
        "_rank",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words with no repeated word trigrams."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(n_words))
    letters = (rng.choices(string.ascii_lowercase, k=length) for length in lengths)
    return " ".join(map("".join, letters))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    row_dicts = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    return create_df(spark, row_dicts, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_unchanged(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
