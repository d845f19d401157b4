"""Tests for byte-level BPE, using the regex and tiktoken libraries as references."""

import base64
import random
import struct
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import EDGE_CASE_TEXTS, read_texts
from tests.support.compare import assert_rows
from weekbeat.llm.arrays import unflatten_bytes, flatten_bytes
from weekbeat.llm.byte_bpe import decode_documents, encode_documents
from weekbeat.llm.pretokenizer import pretoken_offsets
from weekbeat.llm.queries import bpe_round_trips
from weekbeat.llm.tokens import vocabulary_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"


@cache
def library(name: str = RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("'''  \n \x1cstrevmldS1½.é語😀", max_size=14), min_size=1, max_size=4
    )
)
def test_pretokens_match_reference_regex(texts):
    array = pa.array(texts)

    pretokens = unflatten_bytes(
        flatten_bytes(array)[0], pretoken_offsets(array)
    ).to_pylist()

    assert pretokens == [
        match.encode() for text in texts for match in regex.findall(PATTERN, text)
    ]


def test_round_trip_matches_tiktoken_ids_and_restores_text(spark, corpus_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library().encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [build_expected_row(*document) for document in read_texts(corpus_dir)]

    assert_rows(bpe_round_trips(spark, corpus_dir), expected)


@pytest.mark.parametrize("ranks", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_ids_and_offsets_match_tiktoken_for_all_scripts_and_long_pretokens(
    documents_of, ranks
):
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x32400, 3)]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(f"{chr(cp)}'s" for cp in code_points)
    ]
    texts += ["".join(rng.choices("etaoin", k=length)) for length in range(25, 300, 3)]

    encoded_df = encode_documents(
        documents_of(enumerate(texts)), vocabulary_path(ranks)
    )

    for doc_id, ids, offsets in encoded_df.collect():
        assert ids == library(ranks).encode_ordinary(texts[doc_id])
        lengths = map(len, library(ranks).decode_tokens_bytes(ids))
        assert offsets == [0, *accumulate(lengths)][:-1]


def test_decode_returns_bytes_for_partial_characters(spark):
    ids = library().encode_ordinary("語")
    rows = [(1, ids), (2, ids[:1]), (3, []), (4, None)]

    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded = dict(decode_documents(encoded_df, vocabulary_path(RANKS_FILE)).collect())

    assert decoded == {
        1: "語".encode(),
        2: library().decode_bytes(ids[:1]),
        3: b"",
        4: b"",
    }


def test_decode_raises_on_unknown_token_id(spark):
    encoded_df = spark.sql("SELECT 1 AS doc_id, array(50256) AS ids")

    with pytest.raises(PythonException, match="out of bounds"):
        decode_documents(encoded_df, vocabulary_path(RANKS_FILE)).collect()


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    documents = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")

    (row,) = encode_documents(documents, vocabulary_path(RANKS_FILE)).collect()

    assert row.ids == library().encode_ordinary("a�b")
