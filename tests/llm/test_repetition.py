"""Test suffix arrays and the repetition rules built on them against brute-force references."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np

from curbline.llm.repetition import evaluate_repetition
from curbline.llm.suffix_array import lcp_array, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_rows


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(ngram_size)
    }


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        symbols = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 60))
        suffix_order = sorted(range(len(symbols)), key=lambda n: symbols[n:])
        lcp_lengths = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in pairwise(suffix_order)
        ]
        assert suffix_array(np.array(symbols)).tolist() == suffix_order
        assert lcp_array(np.array(symbols), np.array(suffix_order)).tolist() == [
            0,
            *lcp_lengths,
        ]


def test_repetition_metrics_match_brute_force(spark):
    rng, fragments = random.Random(3), ["a ", "é\n", "😀# ", "dd\t", "\n", "e ", "f "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(120)),
    ]
    rows = [*enumerate(texts), (None, "a b c a b c"), (3, "one")]
    evaluated_rows = records(
        evaluate_repetition(with_conflicting_columns(documents(spark, rows)))
    )

    assert Counter((row["doc_id"], row["text"]) for row in evaluated_rows) == Counter(
        rows
    )
    assert_conflicting_columns_unchanged(evaluated_rows)
    for row in evaluated_rows:
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        n_repeat_words = len(find_repeated_positions(words, 3))
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeat_words,
            "longest_repeat": sum(
                bool(find_repeated_positions(words, n)) for n in range(1, len(words))
            ),
            "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        }
        assert {name: row[name] for name in expected} == expected


def test_rejects_documents_by_repeat_coverage_or_longest_repeat(spark):
    def repeat_passage(passage_words, gap_words):
        return f"{generate_text(1, passage_words)} {generate_text(2, gap_words)} {generate_text(1, passage_words)}"

    texts = [
        generate_text(3, 50),
        generate_text(3, 49),
        repeat_passage(200, 2000),
        repeat_passage(201, 2000),
        repeat_passage(45, 100),
    ]
    evaluated_df = evaluate_repetition(
        documents(spark, enumerate([*texts, "la " * 200_000]))
    )
    assert "Join" not in get_physical_plan(evaluated_df)
    rows = records(evaluated_df.drop("text").orderBy("doc_id"))
    assert [row["kept"] for row in rows] == [True, False, True, False, False, False]
    assert [row["base_failed"] for row in rows] == [
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert [row["longest_repeat"] for row in rows[2:]] == [200, 201, 45, 199_999]
    assert rows[4]["repeat_spans"] == [
        {"start": 0, "end": 45},
        {"start": 145, "end": 190},
    ]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert collect_rows(
        evaluate_repetition(malformed_df).select("n_words", "word_chars")
    ) == [(2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(documents(spark, [])).isEmpty()
