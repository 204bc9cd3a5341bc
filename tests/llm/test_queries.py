"""Test the named queries on the sample corpus against SQL, source texts or held-out labels."""

import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from curbline.llm import queries
from tests.llm.support import records, split_words
from tests.support import assert_rows, collect_rows

SQL_BY_QUERY = {
    queries.repetition_verdicts: queries.BASE_MEASURES_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.deduplicated_passages: queries.DEDUPLICATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def texts(sample_data):
    table = pq.read_table(
        f"{sample_data}/documents.parquet", columns=["doc_id", "text"]
    )
    return {doc_id: text or "" for doc_id, text in sorted(collect_rows(table))}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_data}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, sample_data).select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def test_stored_token_offsets_and_checksums_match_direct_encoding(
    spark, sample_data, texts
):
    tokenizer = Tokenizer.from_file(
        queries.resolve_vocabulary_path(queries.WORD_TOKENIZER_FILE)
    )
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spark, sample_data), expected)


def test_byte_bpe_round_trips_every_document(spark, sample_data, texts):
    digests_df = queries.byte_bpe_round_trip(spark, sample_data).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        digests_df,
        [(doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in texts.items()],
    )


def test_duplicates_share_a_group_and_fingerprints_are_16_hex_digits(
    spark, sample_data, texts
):
    rows = records(queries.simhash_groups(spark, sample_data))
    groups = {(texts[row["doc_id"]], row["component_id"]) for row in rows}
    assert len(groups) == len(set(texts.values())) < len(rows) == len(texts)
    assert all(
        row["fingerprint"] == f"{int(row['fingerprint'], 16):016x}" for row in rows
    )


def test_deduplicated_lines_are_unique(spark, sample_data, texts):
    rows = records(queries.deduplicated_lines(spark, sample_data))
    lines = [
        line
        for row in rows
        for line in (row["text"] or "").split("\n")
        if split_words(line)
    ]
    assert len(rows) == len(texts) < len(lines) == len(set(lines))


def test_every_document_is_fully_scheduled(spark, sample_data, texts):
    schedule_df = queries.mixture_schedule(spark, sample_data).filter("epoch = 0")
    expected_lengths = [(doc_id, len(text) + 1) for doc_id, text in texts.items()]
    assert_rows(schedule_df.groupBy("doc_id").sum("length"), expected_lengths)


@pytest.fixture(scope="module")
def held_out(spark, sample_data):
    corpus_dir = str(Path(sample_data).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    return records(
        scores_df.join(queries.read_table(spark, corpus_dir, "labels"), "doc_id")
    )


@pytest.mark.parametrize("verdict", ["predicted", "flagged"])
def test_held_out_toxicity_precision_is_at_least_90_percent(held_out, verdict):
    assert np.mean([row["toxic"] for row in held_out if row[verdict]]) >= 0.9


def test_held_out_toxicity_recall_is_at_least_90_percent(held_out):
    for prediction_col in ("predicted", "flagged"):
        assert np.mean([row[prediction_col] for row in held_out if row["toxic"]]) >= 0.9
