"""Test corpus data and helpers. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from weekbeat.llm.queries import load_reference_sql

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
LABEL_TYPES = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "locator",
    "row",
    "digest",
    "size",
    "count",
    "word",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "X",
    "12345 67.8 %$!",
    "two words",
    "Two   WORDS\n",
    "É é İ ı ß ẞ Σίσυφος ΟΔΟΣ. J̌ é, ́",
    "é É",
    "it's we'LL they're'd ''s ' s 'tis o'",
    "a  b   \n\n c  d  e 　 f\x85 g\x1c h\x1f  ",
    "日本語のテキスト、空白なし。한국어 텍스트 हिन्दी ١٢٣ ½ Ⅷ",
    "😀👩‍👩‍👧 \U0010ffff ﻿ �",
    "nul\x00in\x00\x00 between",
    "before<|endoftext|>after <|startoftext|>. <|ENDOFTEXT|> <|endoftext",
    "a" * 5000,
    "ab " * 3000,
]


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri vo de pa"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, unusual or long texts, duplicates, and reused or extreme IDs."""
    base_rows = [
        (100 + n, generate_text(n, 60), "xx", f"site{n % 3}") for n in range(12)
    ]
    return [
        *(
            (n, text, None if n % 2 else "yy", None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *base_rows,
        *base_rows[:2],
        (100, generate_text("reused id", 40), "xx", "site0"),
        (None, base_rows[3][1].upper(), "xx", "site0"),
        (None, generate_text("no id", 40), None, None),
        (None, None, None, None),
        (-(2**63), base_rows[4][1], "xx", ""),
        (2**63 - 1, base_rows[4][1], "", "site1"),
        (200, generate_text("long", 120_000), "xx", "site1"),
    ]


def write_corpus(
    data_dir: Path,
    rows: Iterable[tuple],
    labels: Iterable[tuple] = (),
    extra_columns: Iterable[str] = (),
) -> str:
    """Write ``documents`` and ``labels`` in three files each; missing trailing values are null."""
    tables = {"documents": (rows, DOCUMENT_TYPES), "labels": (labels, LABEL_TYPES)}
    for name, (values, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in values], pa.schema(types)
        )
        for column in extra_columns:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = len(table) // 3 + 1
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(
                table.slice(min(part * rows_per_file, len(table)), rows_per_file), path
            )
    return str(data_dir)


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{_parquet_glob(data_dir)}'")
        return connection.sql(load_reference_sql(query_name)).fetchall()


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Return ``(doc_id, text)`` for every document, replacing null text with an empty string."""
    return duckdb.sql(
        f"SELECT doc_id, coalesce(text, '') FROM '{_parquet_glob(data_dir)}'"
    ).fetchall()


def _parquet_glob(data_dir: str) -> Path:
    path = Path(data_dir, "documents.parquet")
    return path / "*.parquet" if path.is_dir() else path
