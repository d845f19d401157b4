import runpy

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpora import edge_case_rows, write_corpus
from weekbeat.llm.queries import EOS_TOKEN_ID
from weekbeat.llm.tokens import vocabulary_path


def test_cli_runs_corpus_query(spark, odd_dir, output_dir, monkeypatch):
    argv = ["weekbeat.llm", "document_fingerprints", odd_dir, "--save", output_dir]
    monkeypatch.setattr("sys.argv", argv)

    runpy.run_module("weekbeat.llm", run_name="__main__")

    assert spark.read.parquet(output_dir).count() == len(edge_case_rows())


def test_cli_saves_training_sequences_with_token_ids(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = write_corpus(
        tmp_path, [(1, None), (2, "the longer of two texts"), (3, "short")]
    )
    argv = ["weekbeat.llm", "training_sequences", input_dir, "--save", output_dir]
    monkeypatch.setattr("sys.argv", argv)

    runpy.run_module("weekbeat.llm", run_name="__main__")

    (sequence,) = spark.read.parquet(output_dir).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    *long_ids, short_id = tokenizer.encode(
        "the longer of two texts short", add_special_tokens=False
    ).ids
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *long_ids,
        EOS_TOKEN_ID,
        short_id,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
    ]
    assert (sequence.doc_ids, sequence.offsets) == ([2, 3, 1], [0, 6, 8])
