"""Test cached token counts against full-text encoding by the tokenizer libraries."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import read_texts
from tests.support.compare import assert_rows
from tests.support.tables import list_parquet_files
from weekbeat.llm import tokens
from weekbeat.llm.corpus import read_documents
from weekbeat.llm.queries import document_token_counts
from weekbeat.llm.token_counts import CACHE_DATASET, count_tokens
from weekbeat.llm.tokens import LibraryTokenizer, SliceCache, vocabulary_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def actual_token_ids(documents, path: str) -> list[list[int]]:
    packed = documents.select(
        "doc_id", LibraryTokenizer(path).ids(F.col("text"))
    ).collect()
    return [np.frombuffer(ids, "<u4").tolist() for _, ids in sorted(packed)]


def test_counts_match_tokenizer_library(spark, corpus_dir):
    documents = read_texts(corpus_dir)
    expected_ids = reference_token_ids(
        vocabulary_path(BYTES), [text for _, text in documents]
    )

    assert_rows(
        document_token_counts(spark, corpus_dir),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for (doc_id, text), ids in zip(documents, expected_ids)
        ],
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pretoken_encoding_matches_full_text_encoding(documents_of, name):
    rng = random.Random(0)
    parts = [*"'  \n\t  \x85stAJ1.,!ÉŸÿé́̌Σß語", *"$=-", "re", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(20_000)]
    path = vocabulary_path(name)

    assert actual_token_ids(
        documents_of(enumerate(texts)), path
    ) == reference_token_ids(path, texts)


def test_other_tokenizers_encode_full_text_without_truncation(documents_of, tmp_path):
    config = json.loads(Path(vocabulary_path(BYTES)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    plain_path = tmp_path / "plain.json"
    truncating_path = tmp_path / "truncating.json"
    plain_path.write_text(json.dumps(config))
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    truncating_path.write_text(json.dumps(config))
    texts = ["one, two.\nthree"]

    ids = actual_token_ids(documents_of(enumerate(texts)), str(truncating_path))

    assert ids == reference_token_ids(str(plain_path), texts)


def test_only_distinct_new_texts_are_encoded_and_appended(
    spark, documents_of, output_dir
):
    tokenizer = LibraryTokenizer(vocabulary_path(BYTES))
    first_batch = documents_of(enumerate(["one", "one", "one two", None, ""]))
    count_tokens(first_batch, tokenizer, output_dir)
    initial_files = list_parquet_files(output_dir)
    assert spark.read.parquet(f"{output_dir}/{CACHE_DATASET}").count() == 3

    assert count_tokens(first_batch, tokenizer, output_dir).count() == 5
    assert list_parquet_files(output_dir) == initial_files

    counts = count_tokens(
        documents_of(enumerate(["one two", "One two"])), tokenizer, output_dir
    )
    assert_rows(counts, [(0, 7, 2), (1, 7, 2)])
    assert spark.read.parquet(f"{output_dir}/{CACHE_DATASET}").count() == 4


def test_duplicate_cache_entries_do_not_duplicate_output_rows(documents_of, output_dir):
    tokenizer = LibraryTokenizer(vocabulary_path(BYTES))
    documents = documents_of([(1, "one")])
    count_tokens(documents, tokenizer, output_dir)
    for file in list_parquet_files(output_dir):
        file.with_name(f"again-{file.name}").write_bytes(file.read_bytes())

    assert_rows(count_tokens(documents, tokenizer, output_dir), [(1, 3, 1)])


def test_shared_cache_isolates_counts_by_tokenizer(spark, odd_dir, output_dir):
    documents = read_documents(spark, odd_dir)
    count_tokens(documents, LibraryTokenizer(vocabulary_path(BYTES)), output_dir)
    reference = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(PIECES))

    counts = count_tokens(
        documents, LibraryTokenizer(vocabulary_path(PIECES)), output_dir
    )

    expected = [
        (doc_id, len(reference.encode(text))) for doc_id, text in read_texts(odd_dir)
    ]
    assert_rows(counts.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize("limit, encodings", [(10_000, 2), (0, 4)])
def test_pretoken_cache_evicts_only_when_full(monkeypatch, limit, encodings):
    monkeypatch.setattr(tokens, "CACHE_BYTES", limit)
    cache_misses = []

    def encode(pretokens: list[bytes]) -> list[bytes]:
        cache_misses.extend(pretokens)
        return [pretoken.upper() for pretoken in pretokens]

    cache = SliceCache(encode)
    for _ in range(2):
        assert cache.packed_ids(pa.array(["aba", ""]), np.arange(4)).to_pylist() == [
            b"ABA",
            b"",
        ]
    assert len(cache_misses) == encodings
