"""Generate a small dataset of Parquet tables that covers edge cases.

All data here is synthetic, including the corrupt files and malformed lines.
"""

import datetime
import gzip
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SCHEMAS = {
    "corpus_files": "file_id long, shelf string, folder string, file_name string, "
    "modified_at timestamp, text string",
    "raw_files": "file_path string, file_bytes binary",
    "file_changes": "change_id long, file_id long, change_kind string, shelf string, "
    "folder string, file_name string, text string, changed_at timestamp, received_at timestamp",
    "posting_lines": "export_dir string, export_kind string, line_text string",
    "score_lines": "run_dir string, line_text string",
    "saved_queries": "query_id long, query_text string, holdout boolean",
    "search_log": "request_id long, user_id long, query_text string, asked_at timestamp, "
    "received_at timestamp",
    "judgments": "judgment_id long, query_id long, file_name string, grade int",
    "file_subjects": "file_name string, subject string, holdout boolean",
    "documents": "doc_id long, text string",
    "pages": "page_id long, html string",
    "benchmark": "item_id long, text string",
}

SECONDS_PER_DAY = 86_400
COMMON_WORDS = (
    "ze ul ka daidev zenzom zaiprom klallai promval erble ernd red fish".split()
)

EDGE_CASE_FILES = [
    ("null.txt", None),
    ("empty.txt", ""),
    ("breaks.txt", "\r\n\n\r"),
    ("blank", "  \t "),
    ("#lead.txt", "red fish ze"),
    ("a#####b.txt", "fish.### red. daidev ?"),
    ("tab\tname.TXT", "daidev\tzenzom ze ze ze"),
    ("line\nname.txt", "daidev ka"),
    ("k=v +%20.tar.gz", "red , ; fish\r\nred , fish\rred\nfish\n\nred fish red fish\n"),
    ("ends.", "  (x), y.  \n  Promval søprïr RED Fish"),
    (
        "жук.txt",
        "cafe\u0301 red\u00a0fish\u2028ze\u0085ul \U0001f41f \U00010400ze ze\U00010400",
    ),
    ("\U0001f41f.txt", "- * | red* a|b -red"),
    ("\uff5e.txt", "- * | red* a|b -red"),
]
QUERIES = [
    *(
        None,
        "",
        "   ",
        "red fish",
        "red fish",
        "  fish   red fish ",
        "red\tfish",
        "fish,",
        "RED",
    ),
    *(
        "ze ze",
        "red , ; fish",
        "red , fish",
        ".### ?",
        "-",
        "*",
        "|",
        "-red",
        "fish -red",
    ),
    *(
        "red|red ze",
        "red|nothing|",
        "--",
        "z*",
        "zen* ze",
        "red** w1*",
        "*red",
        "nothing",
    ),
    *(
        "rde",
        "fsh",
        "fishh",
        "fosh",
        "r",
        "ez",
        "\U00010400z",
        "søprir",
        "w1 w2 w3 ze ul ka",
    ),
]

_VALID_GZIP = gzip.compress("\ufeffdaidev ul\r\npromval\r\rlast".encode())
RAW_FILES = [
    ("in/plain.txt", b"x y\r\nul\rdaidev\n"),
    ("in/gaps.md", b"\n\nul\n\n"),
    ("in/null.txt", None),
    ("in/zero.txt.gz", b""),
    ("in/nothing.txt.gz", gzip.compress(b"")),
    ("in/mark.txt", "\ufeffpromval\n\ufeffagain".encode()),
    ("in/mark_only.txt", "\ufeff".encode()),
    ("in/latin.txt", b"a\xe9b \xf0\x90"),
    ("in/latin.gz", gzip.compress(b"a\xe9b \xf0\x90")),
    ("in/sound.txt.gz", _VALID_GZIP),
    ("in/two_members.gz", gzip.compress(b"ul ") + gzip.compress(b"daidev\n")),
    ("in/cut.txt.gz", _VALID_GZIP[:-6]),
    ("in/false.txt.gz", b"daidev is not compressed"),
    ("in/b c+d%20=#1.txt", b"ul ul"),
    ("in/[a]{b,c}*.txt", b"promval"),
    ("in/12:30.txt", b"daidev"),
    ("in/жук.TXT", "ul\u2028ul\x85".encode()),
    ("in/same.txt", b"daidev"),
    ("k=v x/same.txt", b"daidev ul"),
    ("in/_SUCCESS", b""),
    ("in/_a=b.txt", b"hidden"),
    ("in/.same.txt", b"hidden"),
    ("_logs/same.txt", b"hidden"),
    ("in/sub/deep.txt", b"too deep"),
    ("in/year=1/deep.txt", b"too deep"),
    ("loose.txt", b"in no folder"),
    ("/rooted.txt", b"in no folder"),
]


def timestamp_at(seconds: float) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        seconds=seconds
    )


def make_change(
    change_id, file_id, change_kind, file_name, text, changed, received=None
) -> tuple:
    timestamps = timestamp_at(changed), timestamp_at(
        changed if received is None else received
    )
    return change_id, file_id, change_kind, "new", "inbox", file_name, text, *timestamps


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema((field, TYPES[type_name]) for field, type_name in fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    files = _file_rows(rng)
    file_names = sorted({file[3] for file in files} | {"gone.txt"})
    grades = [None, 0, 1, 3]
    subjects = [None, "sea", "land"]
    tables = {
        "corpus_files": files,
        "raw_files": RAW_FILES,
        "file_changes": _change_rows(),
        "posting_lines": _posting_lines(),
        "score_lines": _score_lines(),
        "saved_queries": [(n, query, n % 3 == 0) for n, query in enumerate(QUERIES)],
        "search_log": _query_log_rows(rng),
        "judgments": [
            (n, n % 40, rng.choice(file_names), rng.choice(grades)) for n in range(600)
        ],
        "file_subjects": [
            (name, rng.choice(subjects), len(name) % 4 == 0) for name in file_names
        ],
        "documents": [(file[0], file[5]) for file in files],
        "pages": [(1, "<p>erble</p>"), (2, None), (20, files[20][5])],
        "benchmark": [*enumerate(QUERIES), (99, files[30][5])],
    }
    write_tables(folder, tables)


def _file_rows(rng: random.Random) -> list[tuple]:
    """The odd files, a third of all rows under one name, exact copies, and ordinary ones."""

    def generate_text() -> str:
        vocabulary = COMMON_WORDS + [f"w{rng.randrange(150)}" for _ in range(6)]
        separators = [" "] * 6 + [", ", ".\n", "\r\n"]
        return "".join(
            word + rng.choice(separators) for word in rng.choices(vocabulary, k=24)
        )

    files = [
        *EDGE_CASE_FILES,
        *(("index.html", generate_text()) for _ in range(35)),
        *((f"copy{n}.txt", "twin alike same red") for n in range(3)),
        *((f"file{n}.txt", generate_text()) for n in range(54)),
    ]
    timestamps = [
        None,
        timestamp_at(-1),
        timestamp_at(-31 * SECONDS_PER_DAY - 1),
        timestamp_at(-366 * SECONDS_PER_DAY - 1),
        timestamp_at(-366 * SECONDS_PER_DAY),
    ]
    rows = [
        (n, rng.choice("aab"), f"d{n % 5}", name, rng.choice(timestamps), text)
        for n, (name, text) in enumerate(files)
    ]
    return [
        *rows,
        (500, "bare", "d0", "index.html", timestamp_at(-200 * SECONDS_PER_DAY), None),
    ]


def _change_rows() -> list[tuple]:
    redelivered = make_change(2, 900, "put", "new.txt", "red fish daidev", 50)
    return [
        make_change(1, 4, "put", "renamed.txt", "zenzom red fish fish", 10),
        *[redelivered] * 6,
        make_change(3, 5, "delete", "a#####b.txt", None, 2 * SECONDS_PER_DAY),
        make_change(
            12,
            5,
            "put",
            "late.txt",
            "daidev red fish",
            SECONDS_PER_DAY,
            received=9 * SECONDS_PER_DAY,
        ),
        make_change(4, 6, "delete", "x", None, 100),
        make_change(5, 6, "put", "index.html", "daidev anew", 100),
        make_change(6, 13, "touch", "moved.html", None, 200),
        make_change(7, 901, "delete", "unknown.txt", None, 300),
        make_change(8, 14, "put", "index.html", None, 7 * SECONDS_PER_DAY),
        make_change(9, 15, "delete", "index.html", None, 7 * SECONDS_PER_DAY - 1),
        make_change(13, 900, "put", "new.txt", "zenzom", 10 * SECONDS_PER_DAY),
        make_change(14, 4, "touch", "renamed.txt", None, 11 * SECONDS_PER_DAY),
        make_change(15, 0, "delete", "null.txt", None, 14 * SECONDS_PER_DAY),
    ]


def _posting_lines() -> list[tuple]:
    valid = [
        *("red#####a.txt\t2", "red#####a.txt\t2", "red#####a.txt\t3", "red#####b c\t1"),
        *(
            ".########a.txt\t2",
            ",\t;#####k=v\t1",
            "  #####tab\tname\t4",
            "fish#####a.txt\t1.5E-3",
        ),
        *(
            "fish#####b c\t0",
            "fish#####x\t007",
            "ze#####x\t1234567890",
            "a\nb#####x\t1",
        ),
    ]
    invalid = [
        *(
            None,
            "",
            "red",
            "red#####a.txt",
            "red\t1",
            "#####a\t1",
            "red#####\t1",
            "red######\t1",
        ),
        *(
            f"red#####a\t{number}"
            for number in ("NaN", "1,5", "1 ", "1\n", "1e3", "1E100", "-1")
        ),
    ]
    lines_by_dir = {"one": valid + invalid, "two": valid[2:6], "": invalid[:2]}
    export_kinds = "counts", "tf", "tfidf"
    return [
        (name, kind, line)
        for name in lines_by_dir
        for kind in export_kinds
        for line in lines_by_dir[name]
    ]


def _score_lines() -> list[tuple]:
    lines = [
        "a b\t9.5",
        "c\t10.5",
        "c\t1",
        '"d"\t9.5',
        "e\t9.5000000001",
        " \t95E-1",
        "f\ng\t2",
    ]
    invalid = [None, "", "\t1", "a\tb\t1", "a\t", "a\t1.", "a\t1 ", "a\tNaN", "1"]
    return [("main", line) for line in lines + invalid] + [
        ("a/b=c", line) for line in lines[:2]
    ]


def _query_log_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(400):
        asked_at = rng.randrange(60) * 120 + rng.choice([0, 0, 0.5])
        delay = rng.choice([0, 5, 3600, 3600.5, 3 * SECONDS_PER_DAY, -5000])
        user_id = rng.choice([None, 1, 1, 2, 3])
        rows.append(
            (
                request_id,
                user_id,
                rng.choice(QUERIES),
                timestamp_at(asked_at),
                timestamp_at(asked_at + delay),
            )
        )
    return rows + rows[:20] + [rows[0]] * 200
