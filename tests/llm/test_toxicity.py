"""Toxicity classifier tests on held-out texts. The insults are made-up nonsense words."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbline.llm import text_cnn, toxicity
from curbline.llm.text_cnn import CnnSettings, TextCnn
from curbline.llm.word_hashing import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df

INSULTS = ("grobnik", "snarfle", "blorvat")
LABEL_SCHEMA = "doc_id bigint, toxic int"
SMALL_CNN_SETTINGS = CnnSettings(buckets=1 << 18)


def example(n):
    return f"{generate_text(n, n % 40)} {INSULTS[n % 3] if n % 5 == 0 else ''} {generate_text(-n - 1000, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(600)]
    labels += [
        {"doc_id": n, "toxic": toxic} for n, toxic in ((1, None), (None, 1), (5, 0))
    ]
    docs = documents(
        spark, [*((n, example(n)) for n in range(599)), (599, None), (5, example(5))]
    )
    return toxicity.train_classifier(
        with_conflicting_columns(docs),
        create_df(spark, labels, LABEL_SCHEMA),
        SMALL_CNN_SETTINGS,
    )


def test_classifies_held_out_texts(spark, model):
    docs = documents(spark, [(n, example(n)) for n in range(2000, 2300)])
    scored = records(toxicity.score_toxicity(docs, model))
    assert {row["doc_id"] for row in scored if row["score"] >= 0.7} == set(
        range(2000, 2300, 5)
    )


def test_scores_long_texts_without_truncation_and_handles_edge_cases(spark, model):
    long_text = "calm words " * 100_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(-1, long_text + "Grobnik!")] * 2,
    ]
    scored = records(
        toxicity.score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert [row["doc_id"] for row in scored if row["score"] >= 0.7] == [-1, -1]
    assert [0 <= row["score"] <= 1 for row in scored] == [True] * len(rows)
    assert_conflicting_columns_unchanged(scored)


def test_learns_toxicity_from_word_frequency():
    def make_text(n):
        occurrences = 4 if n % 4 == 0 else n % 2
        return " grobnik ".join(
            generate_text(10 * n + part, 12) for part in range(occurrences + 1)
        )

    texts = hash_words(pa.array(map(make_text, range(700))), SMALL_CNN_SETTINGS.buckets)
    labels = (np.arange(700) % 4 == 0).astype(int)
    network = text_cnn.train(texts.take(range(500)), labels[:500], SMALL_CNN_SETTINGS)
    assert np.array_equal(
        network.score(texts.take(range(500, 700))) >= 0.7, labels[500:]
    )


def test_scores_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = [*map(example, range(3000, 3020)), "", "grobnik " * 30]
    unbatched_scores = [
        model.score(hash_words(pa.array([text]), SMALL_CNN_SETTINGS.buckets))[0]
        for text in texts
    ]
    monkeypatch.setattr(text_cnn, "_POSITIONS_AT_ONCE", 5)
    assert model.score(
        hash_words(pa.array(texts), SMALL_CNN_SETTINGS.buckets)
    ) == pytest.approx(unbatched_scores, abs=1e-5)


def test_words_share_one_embedding_row_per_common_prefix():
    hashed = hash_words(
        pa.array(["Grobniks grobnikish", "grobniks"]), SMALL_CNN_SETTINGS.buckets
    )
    assert [words.tolist() for words in hashed.words] == [[1, 2], [1]]
    assert (hashed.rows[1] == hashed.rows[2]).sum() == len(range(3, len("grobnik") + 1))


def test_gradients_match_finite_differences():
    normal = np.random.default_rng(4).normal
    shapes = [(50, 2), (3, 4), (3,), (3, 2), (1,)]
    network = TextCnn(*(normal(scale=0.4, size=shape) for shape in shapes))
    texts = hash_words(pa.array([generate_text(n, 6) for n in range(4)]), 50)
    labels = np.arange(4) % 2
    gradients, (embedding_rows, embedding_gradients) = network.gradients(texts, labels)
    gradients["embeddings"] = np.zeros(shapes[0])
    np.add.at(gradients["embeddings"], embedding_rows, embedding_gradients)

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.score(texts))).mean()

    for name, gradient in gradients.items():
        weights = getattr(network, name).reshape(-1)
        for i, expected in enumerate(np.ravel(gradient)):
            baseline_loss = compute_loss()
            weights[i] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                expected, abs=1e-4
            )
            weights[i] -= 1e-6


def test_training_respects_text_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(text_cnn, "train", lambda texts, labels, settings: len(texts))
    docs = documents(spark, [(n, "ten bytes.") for n in range(50)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.train_classifier(docs, labels, max_texts=7) == 7
    assert toxicity.train_classifier(docs, labels, max_bytes=35) == 3


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "sure": (0.405, 0.905),
        "unsure": (0.105, 0.305),
        None: (0.105, 0.305),
    }
    rows = [
        {
            "doc_id": 100 * lang_index + n,
            "lang": lang,
            "score": scores[n % 2],
            "toxic": n % 2,
        }
        for lang_index, (lang, scores) in enumerate(scores_by_lang.items())
        for n in range(40)
    ]
    rows.append({"doc_id": -1, "lang": "rare", "score": 0.7, "toxic": 1})
    scored = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, lang string, score double, toxic int")
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, scored))
    assert_rows(
        flagged.groupBy("lang", "threshold").agg(F.count_if("flagged")),
        [("sure", 0.655, 20), ("unsure", 0.205, 20), (None, 0.7, 0), ("rare", 0.7, 1)],
    )


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.train_classifier(
        empty_df, create_df(spark, [], LABEL_SCHEMA), SMALL_CNN_SETTINGS
    )
    assert toxicity.score_toxicity(empty_df, untrained_model).isEmpty()
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "any")]), untrained_model)
        .first()
        .score
        == 0.5
    )
