"""Pure-Python reference implementations for verifying the library on small inputs."""

import gzip
import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

BLANKS = " \t\v\f"


def is_word_char(char: str) -> bool:
    return char == "_" or char.isalpha() or unicodedata.category(char) == "Nd"


def lines(text: str | None) -> list[str]:
    parts = re.split("\r\n|\r|\n", text or "")
    return parts[:-1] if parts[-1] == "" else parts


def terms(text: str | None) -> list[str]:
    tokens = []
    for line in lines(text):
        runs = ["".join(run) for _, run in groupby(line, is_word_char)]
        for i, run in enumerate(runs):
            run = run.lstrip(BLANKS) if i > 0 else run
            tokens.append(run.rstrip(BLANKS) if i < len(runs) - 1 else run)
    return [term for term in tokens if term]


def words(text: str | None) -> list[str]:
    return [term for term in terms(text) if is_word_char(term[0])]


def counts(documents, split=terms) -> Counter:
    return Counter((term, doc_id) for doc_id, text in documents for term in split(text))


def postings(documents, split=terms) -> dict[str, dict[str, float]]:
    """Map each term to its TF-IDF weight in every document that contains it."""
    n_docs = len({doc_id for doc_id, _ in documents})
    frequencies = defaultdict(dict)
    for (term, doc_id), count in counts(documents, split).items():
        frequencies[term][doc_id] = 1 + math.log10(count)
    return {
        term: {
            doc_id: tf * math.log10(1 + n_docs / len(doc_tfs))
            for doc_id, tf in doc_tfs.items()
        }
        for term, doc_tfs in frequencies.items()
    }


def weights(documents) -> list[tuple[str, str, float]]:
    return [
        (term, *entry)
        for term, doc_weights in postings(documents).items()
        for entry in doc_weights.items()
    ]


def ranking(index: dict, query: str) -> list[tuple[str, float, int]]:
    scores = Counter()
    for term in query.split(" "):
        scores.update(index.get(term, {}))
    ranked = sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))
    return [(doc_id, score, rank) for rank, (doc_id, score) in enumerate(ranked, 1)]


def word_matrix(documents) -> tuple[list[str], list[str], np.ndarray]:
    """Return the IDs of documents with words, the vocabulary and the L2-normalized TF-IDF rows."""
    index = postings(documents, words)
    doc_ids = sorted(
        {doc_id for doc_weights in index.values() for doc_id in doc_weights}
    )
    row_by_doc_id = {doc_id: row for row, doc_id in enumerate(doc_ids)}
    matrix = np.zeros((len(doc_ids), len(index)))
    for column, doc_weights in enumerate(index.values()):
        matrix[[row_by_doc_id[doc_id] for doc_id in doc_weights], column] = list(
            doc_weights.values()
        )
    return doc_ids, list(index), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def file_status(path: str, stored: bytes | None) -> tuple[str, bytes | None]:
    """Return a file's ingestion status and its content, which is None if the file is skipped."""
    path_parts = path.split("/")
    if len(path_parts) != 2 or "" in path_parts:
        return "not_input", None
    if any(part[0] in "_." for part in path_parts):
        return "hidden", None
    try:
        content = (
            gzip.decompress(stored)
            if stored and path.endswith(".gz")
            else stored or b""
        )
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", None
    if not content:
        return "empty", content
    return (
        "ok" if content.decode(errors="ignore").encode() == content else "bad_utf8"
    ), content


def read_files(files) -> list[tuple[str, str]]:
    """Return the file name and decoded text of each (path, bytes) pair that is not skipped."""
    contents = (
        (path.split("/")[-1], file_status(path, stored)[1]) for path, stored in files
    )
    return [
        (name, content.decode(errors="replace").removeprefix("\ufeff"))
        for name, content in contents
        if content is not None
    ]
