"""Helpers for building small test corpora. All texts and URLs are synthetic."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foilwake.definitions import get_sql_definition
from tests.compare import assert_same_rows

COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Names that collide with the operators' intermediate or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc_key",
        "row",
        "part",
        "digest",
        "kept",
        "score",
        "fingerprint",
        "features",
        "token_ids",
        "decoded",
    ),
    *(
        "shard",
        "slot",
        "size",
        "number",
        "host",
        "path",
        "node",
        "bad",
        "payload",
        "count",
        "a.b",
        "`",
    ),
)

_SYLLABLES = "ba be ko ku mi mo na ne ra ri ta tu ve vo ya ze".split()


def generate_text(random: Random, num_words: int) -> str:
    return " ".join(
        "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))
        for _ in range(num_words)
    )


def make_corpus_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from the rows, with all ``CONFLICTING_COLUMNS`` appended."""
    columns = COLUMNS[table] | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    return pa.Table.from_pylist(
        [dict(zip(columns, (*row, *CONFLICTING_COLUMNS))) for row in rows],
        pa.schema(columns),
    )


def make_corpus_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_corpus_arrow_table(table, rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus_df(spark, "documents", enumerate(texts))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    for table in COLUMNS:
        pq.write_table(
            make_corpus_arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet")
            .select(list(COLUMNS[table]))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``builders.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def assert_matches_sql(actual: DataFrame, name: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(get_sql_definition(name)).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    random = Random(1)
    base_text = generate_text(random, 60)
    item = generate_text(random, 30)
    long_text = generate_text(random, 120_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            None,
            "one",
            "ONE",
            "two words",
            "É",
            "é",
            "\0",
            "風が吹く。🙂",
            "İ ẞ ǅ",
        ),
        *(
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\n"),
            f"{base_text}\u00a0",
            "a\x0bb\x1cc d",
            "<|endoftext|>",
        ),
        *(
            long_text,
            f"{long_text} {item}.\nReleased under the MIT License.",
            "x" * 300_000,
            "ha " * 50_000,
        ),
        *(
            "CC BY-NC cc_by_nc",
            "apache license version 20",
            "you clown",
            "what a clown",
            "a real clown",
        ),
    ]
    documents = [
        *enumerate(texts),
        *[(100, "repeated row")] * 3,
        *((101, "one id"), (101, "two texts")),
        *((None, "no id"), (None, "no id"), (None, base_text), (None, None)),
        *((-(2**63), "the least id"), (2**63 - 1, "the greatest id")),
    ]
    labels = [(doc_id, 1, int("clown" in (text or ""))) for doc_id, text in documents]
    html = f"<p>{base_text}</p>"
    pages = [
        *(
            (1, "https://WWW.Example.com/en/1?x=/#y", html),
            (2, "http://m.example.com/en/2", html),
            (3, None, None),
        ),
        *(
            (4, "example.com/en/", ""),
            (5, "", "é" * 50),
            (6, "://", "é" * 50),
            (7, "http://net", "x" * 99),
        ),
        *(
            (8, "http://notexample.com/en/", "x" * 99),
            (9, "http://a.example.net/ES/", f"<script>{long_text}"),
        ),
        *(
            (10, "http://a.example.net:80/es/", "\r\n\r\nWARC/1.1\r\n"),
            (11, "x://É.example.net/fr/\r\nA: b", "\0"),
        ),
        *(
            (12, "a?b=http://example.com/en/://c", "<"),
            (13, "http://example.org" + "/a" * 3_000, "!!! ###"),
        ),
        *[(14, "http://example.net#/es/", html.upper())] * 2,
        *(
            (None, "http://example.org/", html),
            (None, None, "n" * 200),
            (None, None, "n" * 200),
        ),
    ]
    return {
        "documents": documents,
        "labels": [*labels, (4, None, None), (5, 0, 1), (999, 1, 1)],
        "benchmark": [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "two words"),
            (None, generate_text(random, 20)),
        ],
        "pages": pages,
    }
