"""Test the suffix array and line-run deduplication against pure-Python reference implementations."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from playtally.llm import queries
from playtally.llm.line_dedup import dedupe_line_runs
from playtally.llm.suffixes import build_suffix_array
from playtally.session import overridden
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import create_docs_df, make_edge_case_rows, read_table_rows


def reference_line_dedup(rows, min_lines=1, min_bytes=1):
    """Scan texts in ID order, removing the longest previously seen run starting at each line."""
    seen, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        nonblank_lines = [lines[i] for i in nonblank_indices]
        for start, line in enumerate(nonblank_lines):
            prefixes = (
                os.path.commonprefix([nonblank_lines[start:], seen_lines[offset:]])
                for seen_lines, offset in seen[line]
            )
            run = max(prefixes, key=len, default=[])
            if len(run) >= min_lines and len("".join(run).encode()) >= min_bytes:
                removed.update(nonblank_indices[start : start + len(run)])
            seen[line].append((nonblank_lines, start))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, sorted(removed))
    return [results[row] for row in rows]


def select_dedup_columns(df):
    return df.select("doc_id", "text", "removed_lines")


def test_suffix_array_and_common_prefixes(spark):
    rng = random.Random(10)
    base = rng.choices(range(50), k=21)
    sequences = [rng.choices(range(3), k=rng.randint(1, 20)) for _ in range(40)]
    sequences += [
        [0] * 27,
        [1, 2] * 9,
        base,
        base,
        base + [7, 8],
        [5] + base[:13] + [99, 1],
        [0],
    ]
    rows = [
        (sequence_id, position, symbol, len(sequence))
        for sequence_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    sorted_suffixes = sorted(
        (sequences[sequence_id][offset:], offset, sequence_id)
        for sequence_id, offset, _, _ in rows
    )
    previous_suffixes = [[], *(suffix for suffix, _, _ in sorted_suffixes)]
    expected = [
        (
            sequence_id,
            position,
            rank,
            len(os.path.commonprefix([suffix, previous_suffixes[rank]])),
        )
        for rank, (suffix, position, sequence_id) in enumerate(sorted_suffixes)
    ]
    symbols = spark.createDataFrame(
        rows, "sequence long, position int, symbol long, length int"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(build_suffix_array(symbols), expected)


def test_removes_later_duplicates_of_runs_meeting_min_lines(spark):
    rows = [
        (3, "own\nfirst\n\nsecond\nthird\nown too\nsecond"),
        (1, "first\nsecond\nthird\n"),
        (2, "third\nfirst"),
        (4, "first\nsecond"),
        (5, None),
    ]
    expected = [
        (1, "first\nsecond\nthird\n", 4, 0, [], 3),
        (2, "third\nfirst", 2, 0, [], 1),
        (3, "own\n\nown too\nsecond", 7, 3, [1, 3, 4], 3),
        (4, "", 2, 2, [0, 1], 2),
        (5, None, 0, 0, [], 0),
    ]
    assert_rows_equal(
        dedupe_line_runs(create_docs_df(spark, rows), min_lines=2, min_bytes=1),
        expected,
    )


def test_removes_short_lines_at_end_of_duplicate_run(spark):
    # The paragraph and its footers are synthetic test data.
    paragraph = "a paragraph that is long enough to count as a run"
    rows = [
        (1, f"{paragraph}\nThe end."),
        (2, f"{paragraph}\nAll rights reserved.\nBye."),
        (3, f"{paragraph}\nAll rights reserved.\nBye."),
        (4, f"{paragraph}\nAll rights reserved.\nThe end."),
    ]
    expected = [
        (*rows[0], []),
        (2, "All rights reserved.\nBye.", [0]),
        (3, "", [0, 1, 2]),
        (4, "The end.", [0, 1]),
    ]
    assert reference_line_dedup(rows, min_bytes=40) == expected
    assert_rows_equal(
        select_dedup_columns(
            dedupe_line_runs(create_docs_df(spark, rows), min_bytes=40)
        ),
        expected,
    )


def test_removes_short_duplicate_lines_regardless_of_frequency(spark):
    # The texts and their footer are synthetic test data.
    rows_with_footer = [
        (doc_id, f"text {doc_id}\nAll rights reserved.") for doc_id in range(30)
    ]
    rows = [*rows_with_footer, (30, "A short note."), (31, "A short note.")]
    expected = [
        (*rows_with_footer[0], []),
        *((doc_id, f"text {doc_id}", [1]) for doc_id in range(1, 30)),
    ]
    expected += [(30, "A short note.", []), (31, "", [0])]
    assert_rows_equal(
        select_dedup_columns(dedupe_line_runs(create_docs_df(spark, rows))), expected
    )


@pytest.mark.parametrize("either_join", ["broadcast", "shuffle"], indirect=True)
@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 12), (3, 1)])
def test_overlapping_runs_in_edge_case_rows(spark, either_join, min_lines, min_bytes):
    rng = random.Random(11)
    lines = ["}", "é" * 3, "a rather long line", "footer", "footer", "", " \t", "x\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "same\n" * 8], 100),
        (None, texts[0]),
        (100, texts[0]),
    ]
    result = dedupe_line_runs(create_docs_df(spark, rows), min_lines, min_bytes)
    assert_rows_equal(
        select_dedup_columns(result), reference_line_dedup(rows, min_lines, min_bytes)
    )


def test_removes_duplicate_at_end_of_long_text(spark):
    passage = "a passage that is long enough to count as a run"
    rows = [(1, passage), (2, "".join(f"line {i}\n" for i in range(100_000)) + passage)]
    assert_rows_equal(
        select_dedup_columns(dedupe_line_runs(create_docs_df(spark, rows))),
        reference_line_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedupe_line_runs(create_docs_df(spark, [])), [])


def test_sample_matches_reference_without_python_udfs(spark, sample_dir):
    result = queries.texts_without_repeated_lines(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(select_dedup_columns(result), reference_line_dedup(rows))


def test_sample_matches_reference_with_min_bytes(spark, sample_dir):
    result = dedupe_line_runs(
        queries.read_table(spark, sample_dir, "documents"), min_bytes=40
    )
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        select_dedup_columns(result), reference_line_dedup(rows, min_bytes=40)
    )
