"""Test the edit-distance join against brute-force Levenshtein distances for all line pairs."""

import random
import re

import pytest

from curbline.llm import edit_distance, line_dedup
from curbline.llm.large_groups import pair_slices
from curbline.llm.line_dedup import remove_duplicate_lines
from curbline.storage import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact_lines", "n_near_lines")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def reference_line_dedup(texts, max_edits):
    seen = []

    def classify_line(line):
        if not split_words(line):
            return "blank"
        if line in seen:
            return "exact"
        candidates = [other for other in seen if min(len(other), len(line)) >= 20]
        seen.append(line)
        return (
            "near"
            if any(distance(line, other) <= max_edits for other in candidates)
            else "new"
        )

    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        labels = list(map(classify_line, lines))
        deduped_text = "\n".join(
            line for line, label in zip(lines, labels) if label in ("blank", "new")
        )
        n_lines = len(lines) - labels.count("blank")
        yield doc_id, text and deduped_text, n_lines, labels.count(
            "exact"
        ), labels.count("near")


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_is_exact_and_signature_filter_has_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("ab$é😀", k=n % 90)) for n in range(300)]
    pairs = [
        {"a": line, "b": apply_random_edits(rng, line, rng.randrange(9))}
        for line in lines
    ]
    pairs_df = create_df(spark, pairs, "a string, b string")
    signatures = map(edit_distance.character_signature, (pairs_df.a, pairs_df.b))
    match_col = edit_distance.within_edit_distance(
        pairs_df.a, pairs_df.b, max_edits
    ).alias("close")
    filter_col = edit_distance.passes_signature_filter(*signatures, max_edits).alias(
        "allowed"
    )
    for a, b, is_match, passes_filter in collect_rows(
        pairs_df.select("a", "b", match_col, filter_col)
    ):
        assert is_match == (distance(a, b) <= max_edits)
        assert passes_filter or not is_match


@pytest.mark.parametrize(("max_edits", "slice_rows"), [(2, 512), (3, 4)])
def test_removes_exact_and_near_duplicates_of_earlier_lines(
    spark, max_edits, slice_rows
):
    rng = random.Random(9)
    lines = [
        apply_random_edits(rng, generate_text(n % 12, 4), rng.randrange(6))
        for n in range(120)
    ]
    lines += [f"posted by reader {rng.randrange(10**5)} today" for _ in range(60)]
    lines += ["", " ", "short", "shirt"] * 5
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[n : n + 8]) for n in range(0, len(lines), 8)),
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    deduped_rows = records(
        remove_duplicate_lines(docs_df, max_edits, slice_rows=slice_rows)
    )
    actual = [tuple(row[name] for name in RESULT_COLUMNS) for row in deduped_rows]
    assert_rows(actual, list(reference_line_dedup(texts, max_edits)))
    assert_conflicting_columns_unchanged(deduped_rows)


def generate_templated_line(rng, alphabet, lengths):
    user, post = (
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(2)
    )
    return f"by {user} in the general forum as {post}."


def test_finds_all_near_duplicates_in_two_field_template(spark):
    rng = random.Random(3)
    texts = [generate_templated_line(rng, "abcdé", [3, 4]) for _ in range(70)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randrange(1, 4))
        for _ in range(50)
    ]
    deduped_df = remove_duplicate_lines(
        documents(spark, enumerate(texts)), slice_rows=3
    )
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS), list(reference_line_dedup(texts, 2))
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []

    def spy_pair_slices(entries_df, *args):
        candidate_counts.append(entries_df.count())
        return pair_slices(entries_df, *args)

    monkeypatch.setattr(line_dedup, "pair_slices", spy_pair_slices)
    rng = random.Random(4)
    texts = [
        generate_templated_line(rng, "0123456789abcdef", [10]) for _ in range(3000)
    ]
    texts.append(f"by x{texts[0][4:-2]}x.")
    deduped_df = remove_duplicate_lines(
        documents(spark, enumerate(texts)), slice_rows=64
    )
    assert collect_rows(deduped_df.where("n_near_lines > 0").select("doc_id")) == [
        (3000,)
    ]
    assert candidate_counts[0] < 100


def test_handles_long_lines_duplicate_rows_and_null_ids_without_python_udfs(
    spark, monkeypatch
):
    plans, write_table = [], workspace.write_table

    def spy_write_table(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(workspace, "write_table", spy_write_table)
    long_line = generate_text(1, 20_000)
    rows = [
        (None, long_line),
        (1, f"x{long_line}y"),
        (2, f"{long_line}four"),
        (3, "twice"),
        (3, "twice"),
    ]
    deduped_df = remove_duplicate_lines(documents(spark, rows))
    assert_rows(deduped_df.select("doc_id", "text"), [rows[0], (1, ""), *rows[2:]])
    assert plans and not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(deduped_df)])
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
