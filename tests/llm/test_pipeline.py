"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybridge.llm.documents import stored
from tallybridge.llm.tokens import build_encoding, read_ranks
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    random_sentence,
)


def write_corpus(data_dir, docs, labels, items) -> str:
    for name, rows, column_types in (
        ("documents", docs, {"doc_id": pa.int64(), "text": pa.string()}),
        ("labels", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        ("benchmark", items, {"item_id": pa.int64(), "text": pa.string()}),
    ):
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_changes_only_the_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [(doc_id, random_text(rng)) for doc_id in range(100)]
    toxic_rows = [(doc_id, f"{random_text(rng)} Quux.") for doc_id in range(100, 120)]
    benchmark_text = random_sentence(rng, 20)
    unique_line = random_sentence(rng)
    long_line = random_sentence(rng, 2000)
    duplicate_line_rows = [
        (200, f"{unique_line}\n{clean_rows[0][1]}"),
        (201, clean_rows[1][1]),
    ]
    near_duplicate = (301, f"{long_line} more")
    contaminated = (400, f"{random_sentence(rng)} {benchmark_text}")
    edge_cases = edge_case_rows()
    rows = [
        *clean_rows,
        *toxic_rows,
        *duplicate_line_rows,
        (300, long_line),
        near_duplicate,
        contaminated,
        *edge_cases,
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(115)]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, benchmark_text)])

    expected_changes = [
        (toxic_rows, []),
        (duplicate_line_rows, [(200, unique_line)]),
        (
            [
                near_duplicate,
                edge_cases[1],
                edge_cases[2],
                edge_cases[4],
                edge_cases[8],
            ],
            [],
        ),
        ([contaminated], []),
    ]
    docs_df = input_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for (name, stage), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = stored(stage(spark, docs_df, data_dir))
        for row in removed_rows:
            rows.remove(row)
        rows += added_rows
        remaining_rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes, name
        assert sort_rows(row[:2] for row in remaining_rows) == sort_rows(rows), name
        assert all(
            row.n_chars == len(row.text)
            for row in remaining_rows
            if row.text is not None
        ), name

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    encode = build_encoding(read_ranks()).encode_ordinary
    assert {chunk.doc_id for chunk in chunks} == {doc_id for doc_id, _ in rows}
    n_tokens = sum(len(encode(text or "")) for _, text in rows)
    assert sum(chunk.n_tokens for chunk in chunks) == n_tokens


@pytest.mark.parametrize(
    ("docs", "packed"), [([], []), ([(2, "Same."), (1, "same.")], [1])]
)
def test_runs_end_to_end_with_empty_labels_and_benchmark(spark, tmp_path, docs, packed):
    chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path, docs, [], []))
    assert [chunk.doc_id for chunk in chunks_df.collect()] == packed
