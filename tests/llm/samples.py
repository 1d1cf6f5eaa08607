"""Small tables with odd rows. All texts, insults, addresses and pages are made up for the tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.queries import TOKENIZER_FILE
from tests.support import table_to_rows

LONG = pa.int64()
TEXT = pa.string()
LABEL = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": LABEL, "toxic": LABEL},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
}
# Temporary column names used internally by the operators and their underlying joins.
INTERNAL_COLUMN_NAMES = (
    "row id_hash text_hash key bytes unique order serial number first n component n_winners "
    "fit canonical possible entry block digest turn segment _bucket _left _slice _place a.b"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate lines of random synthetic words with no long repeated substrings."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra te vi zo bé güa dr".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).rstrip()


PASSAGE = generate_text(70, 1001)
QUESTION = generate_text(25, 1002)

EDGE_CASE_TEXTS = [
    (0, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r"),
    (3, "One"),
    (4, "two WORDS"),
    (
        5,
        "no\xa0break\u2028here\x85 İÉ 😀 \x00 e\u0301.\u0301 it's <|endoftext|> a!'s x.y",
    ),
    (6, generate_text(60_000, 6)),
    (7, generate_text(300, 7)),
    (8, generate_text(300, 7)),
    (9, generate_text(300, 7).upper()),
    (10, generate_text(3000, 10)),
    (11, generate_text(3000, 10) + " more"),
    (12, f"{generate_text(80, 12)} é{PASSAGE}é {generate_text(80, 120)}"),
    (13, f"{generate_text(90, 13)} ©{PASSAGE}è"),
    (14, f"{PASSAGE} {generate_text(500, 14)} {PASSAGE}"),
    (15, f"{generate_text(50, 15)} {QUESTION} {generate_text(50, 150)}"),
    (16, "a" * 5000),
    (17, "spam and eggs " * 700),
    (18, "b" * 200),
    (19, "c" * 201),
    (20, generate_text(100, 20)),
    (20, generate_text(100, 20)),
    (21, generate_text(100, 21)),
    (21, generate_text(100, 210)),
    (None, generate_text(100, 22)),
    (None, generate_text(100, 220)),
    (None, generate_text(300, 7)),
    (None, None),
    (-5, "BUY!! ### NOW $$$ " * 3 + "\nsame line" * 20),
    (2**62, generate_text(40, 62)),
]
EDGE_CASE_TABLES = {
    "documents": [
        (*row, None, "s", len(row[1] or "") or None) for row in EDGE_CASE_TEXTS
    ],
    "labels": [
        (0, 0, 1),
        (7, 1, 0),
        (7, 0, 1),
        (9, None, None),
        (10, 1, 0),
        (17, 0, 1),
        (99, 1, 1),
    ]
    + [(20, 1, 0), (21, 1, 0), (None, 1, 1)],
    "benchmark": [
        (2, QUESTION),
        (2, QUESTION),
        (10, " ".join(QUESTION.split()[5:18]).title()),
        (3, "Two, words!"),
        (3, "eggs spam"),
        (4, None),
        (5, "?!"),
        (6, "one two"),
        (7, "spam and eggs " * 9),
        (None, "more"),
    ],
    "pages": [
        (0, None, None),
        (1, "", ""),
        (2, "no-scheme.example.net/en/", "<p>é😀</p>"),
        (3, "HTTP://WWW.Example.NET/en/a?x=1#f", "<p>é😀</p>"),
        (4, "http://example.net/EN/", "WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n"),
        (5, "http://example.net", generate_text(60_000, 5)),
        (6, "http://badexample.net/en/", "<p>same</p>"),
        (6, "http://badexample.net/en/", "<p>same</p>"),
        (None, "http://a.example.com/de/x\r\nInjected: yes", "<p>same</p>"),
        (None, "http://example.com?u=http://b.net/", "<p>alone</p>"),
        (7, "http://shop.example.com/x?b=2&a=1", "<title>BUY!! NOW</title>"),
        (
            8,
            "https://www.shop.example.com:443//x/?a=1&utm_source=m&b=2#top",
            "<p>8</p>",
        ),
        (9, "http://shop.example.com/x?a=1", "<p>9</p>"),
        (10, "http://É.example.org/fr/", "<title>$$$</title>"),
        (11, "://", "<p>11</p>"),
    ],
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all four tables as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return table_to_rows(
        pq.read_table(f"{folder}/{table}.parquet", columns=list(columns) or None)
    )


def read_texts(folder: str) -> list[tuple]:
    return read_rows(folder, "documents", "doc_id", "text")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column and one column per internal column name, with that name as its value."""
    extra_columns = (F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(0.5)).alias("tags")
    )


def assert_conflicting_columns_preserved(result: pa.Table) -> None:
    assert len(result) and len(set(result.column_names)) == result.num_columns
    for name in INTERNAL_COLUMN_NAMES:
        assert set(result[name].to_pylist()) == {name}


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
