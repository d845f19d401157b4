"""Test sequence packing against the tokenizer library and sequential best-fit decreasing."""

import random
import struct
import zlib
from bisect import bisect_left, insort
from itertools import accumulate, groupby

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import generate_text, read_texts
from tests.support.compare import assert_rows
from weekbeat.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from weekbeat.llm.queries import packed_pieces
from weekbeat.llm.tokens import LibraryTokenizer, vocabulary_path

VOCABULARY_FILE = "word_bpe_49k.json"


def encode_with_eos(texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    return [
        [*enc.ids, 1] for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    ordered = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(ordered, key=lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total = 0, *accumulate(row.length for row in rows)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


def test_packs_all_tokens_with_sequence_count_close_to_best_fit(spark, corpus_dir):
    documents = read_texts(corpus_dir)
    expected = []
    for (doc_id, _), ids in zip(
        documents, encode_with_eos([text for _, text in documents])
    ):
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, piece_index, start, len(piece), checksum))

    packed = packed_pieces(spark, corpus_dir)

    assert_rows(packed.drop("sequence_id", "offset"), expected)
    best_fit_count = best_fit_decreasing([row[3] for row in expected], 4096)
    assert (
        validate_and_count_sequences(packed.collect(), 4096) <= 1.005 * best_fit_count
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [7] * 3000,
        [51] * 200,
        [100] * 5 + [60] * 40 + [1] * 5000,
        random.Random(0).choices(range(1, 101), k=3000),
        random.Random(0).choices(range(22, 37), k=3000),
    ],
    ids=["all equal", "over half", "mostly tiny", "uniform", "about a third"],
)
def test_packs_difficult_length_distributions_tightly_across_partitions(
    spark, configure, lengths
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(piece_id, length, "old") for piece_id, length in enumerate(lengths)]

    packed = pack_pieces(
        spark.createDataFrame(rows, "id int, length int, offset string"), 100
    )

    pieces = packed.collect()
    assert sorted(row[:2] for row in pieces) == list(enumerate(lengths))
    assert validate_and_count_sequences(pieces, 100) <= 1.02 * best_fit_decreasing(
        lengths, 100
    )


def test_assigns_best_fit_sequences_in_descending_length_order(spark):
    pieces = spark.createDataFrame([(70,), (60,), (55,), (30,), (29,)], "length int")

    seq_ids = dict(pack_pieces(pieces, 100).select("length", "sequence_id").collect())

    assert (
        seq_ids[30] == seq_ids[70]
        and seq_ids[29] == seq_ids[60]
        and len(set(seq_ids.values())) == 3
    )


@pytest.mark.parametrize("length", ["0", "101", "NULL"])
def test_rejects_null_or_out_of_range_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"), 100)


def test_assembled_sequences_contain_each_document_at_its_offset(documents_of):
    texts = [generate_text(i, i) for i in range(8)]
    tokenizer = LibraryTokenizer(vocabulary_path(VOCABULARY_FILE))

    pieces = split_into_pieces(
        documents_of(enumerate(texts)), tokenizer, end_id=1, capacity=40
    )
    sequences = assemble_sequences(pack_pieces(pieces, 40)).collect()

    actual = {}
    for row in sequences:
        ids = struct.unpack(f"<{len(row.ids) // 4}I", row.ids)
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            actual[doc_id] = list(ids[start:end])
    assert actual == dict(enumerate(encode_with_eos(texts)))
