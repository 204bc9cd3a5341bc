"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest

from curbline.llm.top_k import quantize, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df, collect_rows


def create_vectors_df(spark, rows):
    row_dicts = ({"vec_id": vec_id, "vector": vector} for vec_id, vector in rows)
    return with_conflicting_columns(
        create_df(spark, row_dicts, "vec_id bigint, vector array<bigint>")
    )


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        other_candidates = (row for row in candidates if row[0] != query_id)
        scores = sorted(
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in other_candidates
        )
        for rank, (neg_score, vec_id) in enumerate(scores[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    ("largest", "bin_bits"), [(2, 3), (2**28, 16)], ids=["ties", "huge"]
)
def test_top_k_is_exact_across_blocks(spark, largest, bin_bits):
    rng = random.Random(5)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 130)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 280)] + [(300, [0] * 4)]
    queries = [row for row in rows if row[0] % 20 == 0]
    options = {"query_block": 5, "candidate_block": 60, "bin_bits": bin_bits}
    top_k_df = top_inner_products(
        create_vectors_df(spark, queries), create_vectors_df(spark, rows), 7, **options
    )
    assert_rows(top_k_df, list(reference_top_k(queries, rows, 7)))


def test_skips_invalid_rows_and_deduplicates_query_ids_but_not_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    duplicate_id_rows = [(1, [1, 2]), (2, [4])]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *duplicate_id_rows, (None, [9]), (5, None), (6, [1, None])]
    )
    expected = list(reference_top_k(valid_rows, valid_rows + duplicate_id_rows, 20))
    assert_rows(top_inner_products(vectors_df, vectors_df, 20), expected)


def test_heavily_duplicated_candidate_fills_remaining_ranks(spark):
    queries = [(0, [1]), (2, [1]), (9, [-1])]
    rows = [(1, [9]), *[(2, [5])] * 3000, *((3, [-n]) for n in range(200))]
    top_k_df = top_inner_products(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        4,
        candidate_block=99,
    )
    assert_rows(top_k_df, list(reference_top_k(queries, rows, 4)))


def test_empty_queries_or_candidates_return_no_matches(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_null_values(spark):
    values = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [None], None]
    df = create_df(spark, ({"x": x} for x in values), "x array<float>")
    assert collect_rows(df.select(quantize(df.x, 64))) == [([32, -1],), *[(None,)] * 4]
