"""Tests for line deduplication against a single-pass, in-memory reference implementation."""

import random

import pytest

from tallybridge.llm.repeated_lines import (
    dedup_lines,
    drop_repeated_lines,
    winnow_fingerprints,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows


def reference_line_dedup(rows, min_run: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for length in range(1, min_run + 1):
            for start in range(len(lines) - length + 1):
                run = tuple(lines[start : start + length])
                if run in seen and (
                    length == min_run or len(" ".join(run).split()) >= 50
                ):
                    removed.update(range(start + 1, start + length + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for line_num, line in enumerate(lines, 1) if line_num not in removed
        )
        results.append(
            (doc_id, deduped_text, len(lines), len(removed), sorted(removed))
        )
    return results


@pytest.mark.parametrize(("min_run", "alphabet"), [(1, 300), (3, 9), (6, 3)])
def test_removes_duplicate_runs_after_first_occurrence(spark, min_run, alphabet):
    rng = random.Random(min_run)
    rows = [
        (
            doc_id,
            "\n".join(
                f"é {rng.randrange(alphabet)}" for _ in range(rng.randint(1, 14))
            ),
        )
        for doc_id in range(-10, 70)
    ]
    actual = dedup_lines(documents(spark, rows), min_run).collect()
    assert sort_rows(actual) == sort_rows(reference_line_dedup(rows, min_run))
    assert any(0 < row.n_removed < row.n_lines for row in actual)


def make_paragraph(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def test_removes_one_or_two_line_duplicates_of_at_least_50_words(spark):
    long_texts = [
        make_paragraph("a", 50),
        f"{make_paragraph('b', 20)}\n\n{make_paragraph('c', 30)}",
        "字" * 50,
    ]
    short_texts = [
        make_paragraph("d", 49),
        f" {make_paragraph('e', 20)} \n{make_paragraph('f', 29)}",
        "字" * 49,
    ]
    originals = list(enumerate(long_texts + short_texts))
    wrapped = [(10 + n, f"top {n}\n{text}\nend {n}") for n, text in originals]
    duplicates = [(20 + n, text) for n, text in originals]
    actual = drop_repeated_lines(
        documents(spark, originals + wrapped + duplicates)
    ).collect()
    wrappers_only = [(10 + n, f"top {n}\nend {n}") for n in range(3)]
    assert (
        sorted(row[:2] for row in actual)
        == originals + wrappers_only + wrapped[3:] + duplicates[3:]
    )


@pytest.mark.parametrize(
    ("min_run", "gap"), [(2, "\t"), (3, " "), (3, "  "), (5, "\xa0")]
)
def test_combines_line_count_and_word_count_matches(spark, min_run, gap):
    rng = random.Random(min_run)
    lines = [
        make_paragraph(f"p{size}x", size)
        for size in (1, 2, 10, 20, 24, 25, 30, 49, 50, 80)
    ]
    lines = [line.replace(" ", gap, 1) for line in lines]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(150)]
    actual = dedup_lines(documents(spark, rows), min_run).collect()
    assert sort_rows(actual) == sort_rows(reference_line_dedup(rows, min_run))


def test_winnowing_is_sparse_and_covers_every_window(spark):
    text = "\n".join(map(str, range(1000)))
    selected = {
        row.line
        for row in winnow_fingerprints(documents(spark, [(1, text)]), 7).collect()
    }
    assert len(selected) < 300
    assert all(selected & set(range(start, start + 7)) for start in range(1, 995))


def test_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "\nfirst \n\n a\r\n\nb\nc\n\nlast\n\n"),
        (3, "x\n\n\n\n\n\n\n\ny\na\nb"),
        (4, "\na\nb\nc\n \n"),
        (None, "a\nb\nc\nd"),
    ]
    actual = (
        drop_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sort_rows(actual) == sort_rows(
        [rows[0], (2, "\nfirst \n\nlast\n\n"), rows[2], (None, "d")]
    )


def test_keeps_one_occurrence_of_high_frequency_run(spark):
    rows = [
        (n, f"own {n}\nx\ny\nz" if n % 3 == 0 else f"own {n}\nx\ny")
        for n in range(3000)
    ]
    changed = dedup_lines(documents(spark, rows)).filter("n_removed > 0").collect()
    assert {row[:2] for row in changed} == {(n, f"own {n}") for n in range(3, 3000, 3)}


def test_removes_only_duplicate_lines_from_large_document(spark):
    lines = list(map(str, range(300_000)))
    (actual,) = dedup_lines(
        documents(spark, [(1, "\n".join(lines + lines[:50_000]))])
    ).collect()
    assert actual[2:4] == (350_000, 50_000)
    assert actual.text.split("\n") == lines


def test_edge_case_rows_without_duplicate_runs_are_unchanged(spark):
    docs = documents(spark, edge_case_rows())
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(deduped_df.collect()) == sort_rows(docs.collect())


def test_handles_null_text_and_empty_input(spark):
    assert dedup_lines(documents(spark, [(1, None)])).collect() == [(1, None, 0, 0, [])]
    assert dedup_lines(documents(spark, [])).collect() == []
