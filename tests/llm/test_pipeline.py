"""Test the pipeline on a corpus with injected cases for each filter. The insult is made up."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, write_corpus
from weekbeat.llm.corpus import read_documents

FILTER_STAGES = [name for name, _ in corpus_pipeline.STAGES[:-1]]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, output_dir):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(300)}
    rejects_by_stage = {
        "toxicity": {
            doc_id: f"Zorg! {generate_text(doc_id, 150)} zorg"
            for doc_id in range(1000, 1060)
        },
        "language_id": {
            2000: generate_text(0, 150, "да нет при вет"),
            2001: "12 345",
            2002: None,
        },
        "exact_dedup": {-1: clean[1].upper(), -2: clean[1]},
        "near_dedup": {
            3000: f"{clean[2]} One more line.",
            3001: clean[3].replace(" ", "\n"),
        },
    }
    rows = [(doc_id, text, "xx") for doc_id, text in clean.items()]
    rows += [row for cases in rejects_by_stage.values() for row in cases.items()]
    labels = [
        (doc_id, 1, int(doc_id >= 1000)) for doc_id in [*range(200), *range(1000, 1040)]
    ]

    packed = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, labels), output_dir=output_dir
    )

    expected_ids = {row[0] for row in rows}
    for name in FILTER_STAGES:
        expected_ids -= rejects_by_stage[name].keys()
        output_rows = spark.read.parquet(f"{output_dir}/{name}").collect()
        assert sorted(row.doc_id for row in output_rows) == sorted(expected_ids), name
    assert sorted(row.doc_id for row in packed.collect()) == list(clean)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=FILTER_STAGES)
def test_filter_passes_edge_case_rows_through_unchanged(spark, odd_dir, name, stage):
    documents = read_documents(spark, odd_dir)

    filtered = stage(spark, documents, odd_dir)

    row_counts = Counter(filtered.collect())
    assert filtered.dtypes == documents.dtypes
    assert len(row_counts) > 12 and row_counts <= Counter(documents.collect())
    assert max(row_counts.values()) == (1 if name.endswith("dedup") else 2)


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    packed = corpus_pipeline.run(spark, empty_dir)

    assert packed.isEmpty() and "sequence_id" in packed.columns
