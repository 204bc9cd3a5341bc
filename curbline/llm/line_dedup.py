"""Corpus-wide removal of exact and near-duplicate lines, implemented entirely in Spark SQL.

The similarity join partitions lines into segments (Pass-Join; Li et al., 2011). If a line is split
into ``max_edits + 1`` segments, any near duplicate contains one of them unchanged, close to its
original position. Segments are therefore indexed by line length and segment number, and each line
probes the index with the few substrings that could be a segment of a line of equal or slightly
shorter length. Candidate generation shuffles only hashes; text is fetched only to verify the
candidates.
"""

from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import edit_distance
from curbline.llm.documents import document_key, pack_with_key, text, unpack_rows
from curbline.llm.edit_distance import common_prefix_length, let
from curbline.llm.large_groups import pair_slices
from curbline.llm.words import WORD_PATTERN
from curbline.operators.rows import union_all
from curbline.storage.workspace import Stage, scratch, staged

# Reindexing replicates a line about as many times as comparing it against this many slices.
_REINDEX_THRESHOLD_SLICES = 8


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, slice_rows: int = 512
) -> DataFrame:
    """Deduplicate lines in ``text`` and add ``n_lines``, ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on ``\\n`` and ordered by document id, then position. A line is dropped as an
    exact duplicate if it equals an earlier line, or else as a near duplicate if any earlier line,
    kept or not, is within ``max_edits``. Near matching requires both lines to have ``min_chars``
    characters, because all short lines are a few edits apart. ``slice_rows``, the number of lines
    per bucket compared at once, affects only performance.

    Blank lines are always kept and are not counted, and null text stays null. Lines are compared
    in full regardless of length. Rows with the same id and text are treated as one document and
    get the same result.
    """
    if not 0 <= max_edits <= edit_distance.MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {edit_distance.MAX_EDITS}")
    texts = docs.select(document_key(), text())
    with scratch(docs.sparkSession) as stage:
        distinct_lines = stage(_distinct_lines(texts, max_edits, min_chars))
        candidates = stage(_find_candidate_lines(distinct_lines, max_edits, stage))
        entries = stage(_attach_line_text(candidates, texts))
        entries = _reindex_hot_keys(entries, max_edits, slice_rows, stage)
        near_duplicates = _find_near_duplicate_lines(
            pair_slices(entries, "key", "place", slice_rows, stage), max_edits
        )
        lines_by_doc = staged(_group_lines_by_document(distinct_lines, near_duplicates))
    return _rebuild_documents(docs, lines_by_doc)


def _split_lines(doc_text: Column) -> Column:
    return F.split(doc_text, "\n")


class _Probe(NamedTuple):
    """A substring of ``width`` characters at offset ``start``, with its index lookup ``key``."""

    key: Column
    start: Column
    width: Column


def _build_probes(text_col: str, max_edits: int, scope: Column) -> list[_Probe]:
    """Build the index probes for ``text_col``, whose length is in the ``n_chars`` column.

    The first ``max_edits + 1`` probes are the string's own segments. Segment ``n`` only needs to be
    probed at shifts reachable with at most ``n`` edits before it and the remaining edits after it:
    if either side has more, another segment is also intact.
    """
    n_segments = max_edits + 1

    def build_probe(length_diff: int, n: int, shift: int) -> _Probe:
        length = F.col("n_chars").cast("long") - length_diff
        start, end = (
            (length * boundary / n_segments).cast("int") for boundary in (n, n + 1)
        )
        substring = F.substr(text_col, start + shift + 1, end - start)
        return _Probe(
            F.xxhash64(scope, length, F.lit(n), substring), start + shift, end - start
        )

    return [
        build_probe(length_diff, n, shift)
        for length_diff in range(n_segments)
        for shift in sorted(range(-max_edits, n_segments), key=abs)
        for n in range(n_segments)
        if abs(shift) <= n and abs(shift - length_diff) <= max_edits - n
    ]


def _distinct_lines(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning ``line_hash``, first ``place`` and ``keys``."""
    keys = F.array(
        *(probe.key for probe in _build_probes("line", max_edits, scope=F.lit(0)))
    )
    return (
        texts.select(
            "document",
            F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("n_chars", F.length("line"))
        .select(
            F.xxhash64("line").alias("line_hash"),
            F.xxhash64("n_chars", "line").alias("second_hash"),
            F.struct("document", "line_no").alias("place"),
            F.when(F.col("n_chars") >= min_chars, keys).alias("keys"),
        )
        .groupBy("line_hash", "second_hash")
        .agg(F.min("place").alias("place"), F.first("keys").alias("keys"))
        .drop("second_hash")
    )


def _find_candidate_lines(
    distinct_lines: DataFrame, max_edits: int, stage: Stage
) -> DataFrame:
    """Return, per ``document``, the lines that match another in the index and the matching keys."""
    segment_keys = F.explode(F.slice("keys", 1, max_edits + 1)).alias("key")
    sole_owner = F.when(F.count("*") == 1, F.min("line_hash")).alias("owner")
    index = stage(
        distinct_lines.select("line_hash", segment_keys).groupBy("key").agg(sole_owner)
    )
    return (
        distinct_lines.select("line_hash", F.explode("keys").alias("key"))
        .join(index, "key")
        .filter(~F.col("owner").eqNullSafe(F.col("line_hash")))
        .select(
            "key",
            F.explode(F.array_compact(F.array("line_hash", "owner"))).alias(
                "line_hash"
            ),
        )
        .groupBy("line_hash")
        .agg(F.collect_set("key").alias("keys"))
        .join(distinct_lines.select("line_hash", "place"), "line_hash")
        .groupBy("place.document")
        .agg(F.collect_list(F.struct("place", "keys")).alias("wanted"))
    )


def _attach_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``key``, ``place``, ``line`` and ``signature`` for each key of each candidate line."""

    def look_up_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda x: x.withField("line", lines[x["place"]["line_no"]])
        )

    return (
        texts.join(candidates, "document")
        .select(F.inline(let(_split_lines(F.col("text")), look_up_lines)))
        .withColumn("signature", edit_distance.character_signature(F.col("line")))
        .select(F.explode("keys").alias("key"), "place", "line", "signature")
    )


def _reindex_hot_keys(
    entries: DataFrame, max_edits: int, hot_key_threshold: int, stage: Stage
) -> DataFrame:
    """Reindex the lines under hot keys by the text in which they differ, until no hot keys remain.

    Lines generated from the same template all share a segment. Removing an unedited segment from
    two near duplicates cannot increase their distance, so segments of the remaining text on its two
    ``sides`` still match them while separating unrelated lines. Each iteration thus strips a fixed
    part of the template. The loop terminates because the remaining text always gets shorter.
    """
    initial_cols = {"sides": F.array("line", F.lit("")), "is_segment": F.lit(True)}
    levels = [
        _find_key_collisions(
            entries.withColumns(initial_cols), hot_key_threshold, stage
        )
    ]
    while not (hot_entries := levels[-1].filter(F.isnotnull("sides"))).isEmpty():
        stripped = _strip_common_affixes(hot_entries, stage)
        if len(levels) == 1:
            # Only common affixes are stripped so far: distances are unchanged and cheaper to check.
            stripped = stripped.withColumn("line", F.col("core"))
        entries = _index_stripped_text(stage(stripped), max_edits)
        levels.append(
            _find_key_collisions(
                entries, hot_key_threshold * _REINDEX_THRESHOLD_SLICES, stage
            )
        )
    return union_all(levels).filter(F.isnull("sides")).drop("sides")


def _find_key_collisions(
    entries: DataFrame, hot_key_threshold: int, stage: Stage
) -> DataFrame:
    """Filter to keys shared by a segment and another entry. Only hot keys retain ``sides``."""
    key_counts = stage(
        entries.groupBy("key")
        .agg(F.when(F.bool_or("is_segment"), F.count("*")).alias("size"))
        .filter(F.col("size") > 1)
    )
    sides = F.when(F.col("size") > hot_key_threshold, F.col("sides")).alias("sides")
    return stage(
        entries.join(key_counts, "key").select(
            "key", "place", "line", "signature", sides
        )
    )


def _strip_common_affixes(hot_entries: DataFrame, stage: Stage) -> DataFrame:
    """Strip each key's common prefix and suffix from both ``sides`` and join them into ``core``."""

    def get_affix_lengths(side: Column) -> Column:
        prefix_len, suffix_len = (
            common_prefix_length(F.min(s), F.max(s)) for s in (side, F.reverse(side))
        )
        total_len = F.least(prefix_len + suffix_len, F.min(F.length(side)))
        return F.struct(prefix_len.alias("head"), total_len.alias("both"))

    def strip_affixes(side: Column, affix_lengths: Column) -> Column:
        return F.substr(
            side, affix_lengths["head"] + 1, F.length(side) - affix_lengths["both"]
        )

    affix_lengths = F.array(
        *(get_affix_lengths(F.col("sides")[n]) for n in (0, 1))
    ).alias("ends")
    core = F.array_join(F.zip_with("sides", "ends", strip_affixes), "").alias("core")
    affixes_by_key = stage(hot_entries.groupBy("key").agg(affix_lengths))
    return hot_entries.join(affixes_by_key, "key").select(
        "key", "place", "line", "signature", core
    )


def _index_stripped_text(stripped: DataFrame, max_edits: int) -> DataFrame:
    """Emit an entry per probe of each ``core``, with the text around the probe as ``sides``."""

    def build_entry(probe_index: int, probe: _Probe) -> Column:
        end = probe.start + probe.width
        is_valid_span = (
            (probe.start >= 0) & (probe.width > 0) & (end <= F.col("n_chars"))
        )
        sides = F.when(
            is_valid_span,
            F.array(F.left("core", probe.start), F.substr("core", end + 1)),
        )
        is_segment = F.lit(probe_index <= max_edits).alias("is_segment")
        return F.struct(probe.key.alias("key"), sides.alias("sides"), is_segment)

    entries = starmap(
        build_entry, enumerate(_build_probes("core", max_edits, scope=F.col("key")))
    )
    with_length = stripped.withColumn("n_chars", F.length("core"))
    return with_length.select("place", "line", "signature", F.inline(F.array(*entries)))


def _find_near_duplicate_lines(tiles: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of lines within ``max_edits`` of an earlier line.

    One match is enough, so a semi join avoids emitting pairs.
    """
    left, right = (tiles.select(F.struct("*").alias(side)) for side in ("own", "other"))
    join_conditions = [
        F.col("own.key") == F.col("other.key"),
        F.col("own.slice") == F.col("other.partner"),
        F.col("own.partner") == F.col("other.slice"),
        edit_distance.passes_signature_filter(
            F.col("own.signature"), F.col("other.signature"), max_edits
        ),
        F.col("other.place") < F.col("own.place"),
        edit_distance.within_edit_distance(
            F.col("own.line"), F.col("other.line"), max_edits
        ),
    ]
    return left.join(right.hint("merge"), join_conditions, "left_semi").select(
        "own.place"
    )


def _group_lines_by_document(
    distinct_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Collect the line numbers of ``first`` occurrences and ``near`` duplicates per document."""
    positions = distinct_lines.select(
        "place.*", F.lit(False).alias("is_near")
    ).unionByName(near_duplicates.select("place.*", F.lit(True).alias("is_near")))
    return positions.groupBy("document").agg(
        F.collect_list(F.when(~F.col("is_near"), F.col("line_no"))).alias("first"),
        F.collect_set(F.when(F.col("is_near"), F.col("line_no"))).alias("near"),
    )


def _rebuild_documents(docs: DataFrame, lines_by_doc: DataFrame) -> DataFrame:
    first_occurrences, near_duplicates = (
        F.coalesce(name, F.array()) for name in ("first", "near")
    )
    blank_indices = F.transform(
        "lines", lambda line, n: F.when(~line.rlike(WORD_PATTERN), n)
    )
    rows = (
        pack_with_key(docs)
        .join(lines_by_doc, "document", "left")
        .withColumn("lines", F.explode(F.array(_split_lines(text("row.text")))))
        .withColumn("blank", F.array_compact(blank_indices))
    )
    keep_indices = F.sort_array(
        F.concat("blank", F.array_except(first_occurrences, near_duplicates))
    )
    deduplicated_text = F.array_join(
        F.transform(keep_indices, lambda n: F.col("lines")[n]), "\n"
    )
    n_lines = (F.size("lines") - F.size("blank")).cast("long")
    return unpack_rows(
        rows,
        text=F.when(F.col("row.text").isNotNull(), deduplicated_text),
        n_lines=n_lines,
        n_exact_lines=n_lines - F.size(first_occurrences),
        n_near_lines=F.size(near_duplicates).cast("long"),
    )
