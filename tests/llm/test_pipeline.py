"""Test the pipeline end to end on a corpus that exercises every stage."""

from collections import Counter

from pyspark.sql.types import StructType

import corpus_pipeline
from curbline.storage.workspace import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import create_df, write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "\nall rights reserved by the publisher"
    body = generate_text(1, 300)
    edge_cases = [
        (1, body + footer),
        (1, body + footer),
        (2, generate_text(2, 100) + footer.replace("rights", "right")),
        (3, body),
        (4, (body + footer).upper()),
        (5, "buy now " * 100),
        (None, generate_text(3, 100)),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases]
    rows.append({"doc_id": 6, "text": generate_text(4, 7000), "source": "books"})
    rows += [
        {"doc_id": n, "text": generate_text(n, 200), "source": "hot"}
        for n in range(100, 400)
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))

    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = staged(stage(spark, docs_df, str(tmp_path)))
        results[name] = records(docs_df)
        assert_conflicting_columns_unchanged(results[name])
    doc_counts = {
        name: Counter(
            "hot" if row["source"] == "hot" else row["doc_id"] for row in result
        )
        for name, result in results.items()
    }

    deduped_counts = {"hot": 300, None: 1, 1: 1, 2: 1, 6: 1}
    assert doc_counts["quality_rules"] == deduped_counts | {1: 2, 3: 1, 4: 1}
    assert doc_counts["line_dedup"] == deduped_counts | {1: 2, 4: 1}
    assert doc_counts["simhash_near_dedup"] == deduped_counts
    assert 150 < doc_counts["source_mixing"]["hot"] < 220
    assert {**doc_counts["source_mixing"], "hot": 300} == deduped_counts
    assert doc_counts["byte_bpe"] == doc_counts["source_mixing"]
    trimmed_doc = next(row for row in results["source_mixing"] if row["doc_id"] == 2)
    assert (trimmed_doc["text"], trimmed_doc["n_chars"]) == (
        generate_text(2, 100),
        len(generate_text(2, 100)),
    )
    assert all(row["round_trip"] and row["n_tokens"] > 0 for row in results["byte_bpe"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_parquet(
        tmp_path / "documents.parquet", [], StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
