"""Test SimHash fingerprints, bit-sliced Hamming distances and grouping against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from curbline.llm import components
from curbline.llm.bit_slices import find_pairs_within_radius
from curbline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from curbline.storage.workspace import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, create_df, collect_rows


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 8])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    rng = random.Random(radius)
    offsets = [0, 1, 1, 64, 70, 300]
    base_value = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(7)) for _ in range(offsets[-1]))
    values = [base_value ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    pairs = (
        pair
        for start, end in pairwise(offsets)
        for pair in combinations(range(start, end), 2)
    )
    expected = [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= radius
    ]
    actual = find_pairs_within_radius(
        np.array(values, np.uint64), np.array(offsets), radius
    )
    assert sorted(zip(*actual, strict=True)) == expected


def test_groups_include_transitive_near_duplicates(spark):
    words = generate_text(1, 500).split()
    shifted_texts = [" ".join(words[n : n + 400]) for n in range(0, 100, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *shifted_texts,
        shifted_texts[0].upper(),
        generate_text(2, 20_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "ONE"), (None, "only a null id")]
    fingerprints = [fingerprint(text) for _, text in rows]
    adjacency = np.array(
        [[(a ^ b).bit_count() <= 3 for b in fingerprints] for a in fingerprints]
    )
    reachability = np.linalg.matrix_power(adjacency, len(rows))
    member_ids = [
        [row[0] for row, is_reachable in zip(rows, mask) if is_reachable]
        for mask in reachability
    ]
    component_ids = [
        min((n for n in group if n is not None), default=None) for group in member_ids
    ]
    assert (reachability != adjacency).any()

    actual = collect_rows(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, rows)), slice_rows=4
        )
    )
    assert_rows(
        [(doc_id, value % 2**64, component) for doc_id, value, component in actual],
        list(
            zip(
                (doc_id for doc_id, _ in rows), fingerprints, component_ids, strict=True
            )
        ),
    )


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(6).sample(range(-500, 500), 1000)
    edges = ({"node": max(pair), "parent": min(pair)} for pair in pairwise(nodes))
    roots_df = components.find_component_roots(
        create_df(spark, edges, components.EDGE_SCHEMA), staged
    )
    assert_rows(roots_df, [(node, -500) for node in range(-499, 500)])


def test_keeps_exactly_one_row_per_group(spark):
    rows = [(n, generate_text(1, 60)) for n in (7, 4, 4, 9)] + [
        (1, None),
        (2, ""),
        (None, generate_text(2, 60)),
    ]
    deduped_rows = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows(
        [(row["doc_id"], row["text"]) for row in deduped_rows],
        [rows[1], rows[4], rows[6]],
    )
    assert_conflicting_columns_unchanged(deduped_rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
