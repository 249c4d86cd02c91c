"""Test the corpus pipeline by running each stage on the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from playtally.llm.queries import read_table
from playtally.llm.tables import materialize
from tests.compare import collect_rows
from tests.llm.corpus import create_docs_df, make_edge_case_rows, read_table_rows


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def test_every_stage_takes_effect_and_retains_clean_documents(spark, data_root):
    # The smaller samples contain no distinct texts with near-duplicate fingerprints.
    sample_dir = str(data_root / "sf0.1")
    docs = read_table(spark, sample_dir, "documents")
    *filtered, packed = run_pipeline_stages(spark, docs, sample_dir).values()
    stage_rows = [set(collect_rows(result)) for result in (docs, *filtered)]
    assert all(after < before for before, after in zip(stage_rows, stage_rows[1:]))

    passed_ids = {row[0] for row in stage_rows[2]}
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    unwanted_ids = {doc_id for doc_id, _, _ in labels} - clean_ids
    assert len(clean_ids & passed_ids) > 0.97 * len(clean_ids)
    assert len(unwanted_ids & passed_ids) < 0.15 * len(unwanted_ids)
    assert len(stage_rows[3]) == len({row[1].encode().lower() for row in stage_rows[2]})

    pieces = sorted(collect_rows(packed.select("doc_id", "piece", "ids_crc32")))
    assert {piece[0] for piece in pieces} == {row[0] for row in stage_rows[4]}
    pipeline_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        sorted(collect_rows(pipeline_df.select("doc_id", "piece", "ids_crc32")))
        == pieces
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_filters_preserve_schema(spark, data_root, rows):
    docs = create_docs_df(spark, rows)
    *filtered, packed = run_pipeline_stages(
        spark, docs, str(data_root / "sf0.001")
    ).values()
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert packed.filter("piece = 0").count() == filtered[-1].count()
