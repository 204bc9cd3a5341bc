"""Test that scheduling keeps each source within one block of its share and drops no characters."""

from collections import Counter
from itertools import pairwise

import pytest

from curbline.llm.mixing import (
    Mixture,
    mix_documents,
    schedule_documents,
    build_temperature_mixture,
)
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    records,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df


def create_corpus_df(spark, rows):
    row_dicts = (
        dict(zip(("doc_id", "source", "text"), row, strict=True)) for row in rows
    )
    return with_conflicting_columns(
        create_df(spark, row_dicts, "doc_id bigint, source string, text string")
    )


def test_blocks_run_within_their_windows_and_source_lag_is_under_one_block(spark):
    weights = {"a": 7, "b": 5, None: 4, "c": 1}
    rows = [(n, list(weights)[n % 4], "x" * (n % 23)) for n in range(800)]
    schedule_df = schedule_documents(
        create_corpus_df(spark, rows), Mixture(weights, n_blocks=100, block_chars=16)
    )
    scheduled_rows = records(schedule_df.filter("in_mixture").orderBy("position"))

    assert all(
        row["release"] <= row["slot"] < row["deadline"] for row in scheduled_rows
    )
    assert all(
        a["position"] + a["length"] == b["position"]
        for a, b in pairwise(scheduled_rows)
    )
    slots = sorted({(row["slot"], row["source"]) for row in scheduled_rows})
    assert [slot for slot, _ in slots] == list(range(100))
    block_counts = Counter()
    for slot, source in slots:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * weights[name] / 17) < 1
            for name in weights
        )


def test_edge_case_documents_are_fully_scheduled_once_regardless_of_partitioning(spark):
    rows = [(1, "a", None), (2, "a", ""), (None, "a", "é😀"), (3, "a", "x" * 100_000)]
    rows += [(4, "a", "twice")] * 2 + [(5, "unweighted", "text")]
    docs_df = create_corpus_df(spark, rows)
    mixture = Mixture({"a": 1, "absent": 1}, 2, block_chars=1000)
    schedule_df = schedule_documents(docs_df, mixture)
    expected_lengths = [(1, 1), (2, 1), (None, 3), (3, 100_001), (4, 6)]
    assert_rows(schedule_df.groupBy("doc_id").sum("length"), expected_lengths)
    assert_rows(schedule_documents(docs_df.repartition(5), mixture), schedule_df)


def test_small_source_is_upsampled_up_to_max_epochs(spark):
    rows = [
        (0, "small", "123456789"),
        *((n, "large", "123456789") for n in range(1, 30)),
    ]
    mixture = Mixture({"small": 1, "large": 1}, n_blocks=10, block_chars=10)
    mixed_rows = records(
        mix_documents(create_corpus_df(spark, rows), mixture, max_epochs=3)
    )
    assert [row["source"] for row in mixed_rows] == ["large", "small"] * 3 + [
        "large"
    ] * 2
    assert_conflicting_columns_unchanged(mixed_rows)


def test_temperature_mixture_downsamples_only_sources_above_mean_size(spark):
    rows = [(0, "hot", "x" * 399), *((n, f"s{n}", "x" * 24) for n in range(1, 5))]
    mixture = build_temperature_mixture(
        create_corpus_df(spark, rows), block_chars=25, resolution=12
    )
    assert mixture == Mixture({"hot": 8, "s1": 1, "s2": 1, "s3": 1, "s4": 1}, 12, 25)


def test_mixture_includes_source_much_smaller_than_one_block(spark):
    docs_df = create_corpus_df(
        spark, [(0, "tiny", "x"), *((n, "hot", "x" * 999) for n in range(1, 60))]
    )
    mixed_df = mix_documents(
        docs_df, build_temperature_mixture(docs_df, block_chars=1000, resolution=10)
    )
    assert mixed_df.filter("source = 'tiny'").count() == 1


def test_empty_input_returns_empty_schedule(spark):
    docs_df = create_corpus_df(spark, [])
    assert schedule_documents(docs_df, build_temperature_mixture(docs_df)).isEmpty()


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": 10**7}])
def test_rejects_fractional_negative_or_oversized_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights, 1)
