"""Test substring deduplication against brute-force n-gram counts over the whole corpus."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm.phrase_automata import locate_phrases
from curbline.llm.substring_dedup import ShardingSettings, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows


def reference_substring_dedup(rows, ngram_size):
    def get_ngrams(words):
        return [
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [n for n, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed_positions = {start + n for start in starts for n in range(ngram_size)}
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (35, ShardingSettings()),
        (6, ShardingSettings(anchor_words=2, shard_stretches=150, max_variants=3)),
    ],
    ids=["standard", "crowded"],
)
def test_removes_exactly_the_words_in_repeated_ngrams(spark, width, sharding):
    rng = random.Random(10)
    passage = generate_text(1, 80).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 500,
        "ha " * width,
        f"{generate_text(2, 30_000)} {generate_text(1, 40)}",
    ]
    texts += [" ".join(rng.choices(["a", "b", "é", "😀"], k=70)) for _ in range(20)]
    for n in range(20):
        excerpt = rng.choice([" ", "\n\t"]).join(passage[2 * n :][: 25 + n])
        texts.append(
            f"{generate_text(100 + n, n)} {excerpt} {generate_text(200 + n, 9)}"
        )
    rows = [
        *enumerate(texts),
        *[(-1, generate_text(3, 50))] * 2,
        (None, generate_text(1, 36)),
        (8, generate_text(4, 50)),
    ]

    deduped_rows = records(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, rows)), width, sharding
        )
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], split_words(r["text"]))
        for r in deduped_rows
    ]
    assert_rows(actual, list(reference_substring_dedup(rows, width)))
    assert_conflicting_columns_unchanged(deduped_rows)


def test_locate_phrases_returns_all_spans_for_duplicate_texts():
    texts = pa.array(["a b x a b", "x", "y a b", "a b x a b", "x"])
    spans = np.transpose(locate_phrases(pa.array(["a b"]), texts)).tolist()
    assert spans == [[0, 0, 2], [0, 3, 5], [2, 1, 3], [3, 0, 2], [3, 3, 5]]


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark, [(1, " keep\n\na b  c\tthis "), (2, "so a\nb c\n"), (3, "a  b\n")]
    )
    deduped_rows = records(
        remove_repeated_passages(docs_df, window_words=3).orderBy("doc_id")
    )
    assert [row["text"] for row in deduped_rows] == [" keep\n\nthis ", "so ", "a  b\n"]
    assert [row["removed_spans"] for row in deduped_rows] == [
        [{"start": 1, "end": 4}]
    ] * 2 + [[]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
