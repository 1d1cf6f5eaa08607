"""Pure-Python reference implementations of the operators, for lists of (id, text) pairs."""

import re
import string
from collections import Counter, defaultdict
from itertools import batched

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def runs(mask: bytes) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\x01+", mask)]


def repeats(docs: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, repeated byte spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, width)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        covered = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, width)):
            if window_counts[hash(window)] > 1:
                covered[start : start + width] = b"\x01" * width
        remaining = bytes(
            byte for byte, is_covered in zip(text, covered) if not is_covered
        )
        results.append((doc_id, runs(covered), remaining))
    return results


def remove_repeated_spans(docs: list[tuple], width: int) -> list[tuple]:
    """Remove every character that overlaps a repeated byte span from each document."""
    results = []
    for (doc_id, text), (_, spans, _) in zip(docs, repeats(docs, width)):
        offsets = [0, *(offset for span in spans for offset in span), None]
        parts = (
            (text or "").encode()[start:stop] for start, stop in batched(offsets, 2)
        )
        results.append(
            (doc_id, text and "".join(part.decode(errors="ignore") for part in parts))
        )
    return results


def simhash(text: str | None, width: int = 3) -> int:
    words = WORD.findall(lower(text))
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ("01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes))
    return int("".join(bits) or "0", 2)


def components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with its connected component, linking pairs by Hamming distance."""
    labels, unvisited = {}, set(fingerprints)
    while unvisited:
        queue = [unvisited.pop()]
        for value in queue:
            labels[value] = queue[0]
            neighbors = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            queue += neighbors
    return [labels[value] for value in fingerprints]


def counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    words = tuple(WORD.findall(text))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngram_counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(8)}),
    )


def overlap(
    docs: list[tuple], items: list[tuple], width: int, slop: int = 0
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched item IDs, spans) per document."""
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tuple(TERM.findall(lower(text)))
        for phrase in sliding_windows(words, min(width, len(words))) if words else []:
            phrases_by_first_word[phrase[0]].add((item_id, phrase))
    results = []
    for doc_id, text in docs:
        words = TERM.findall(lower(text))
        covered = bytearray(len(words))
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                for stop in range(start + len(phrase), start + len(phrase) + slop + 1):
                    window_iter = iter(words[start:stop])
                    if all(term in window_iter for term in phrase):
                        covered[start:stop] = b"\x01" * (stop - start)
                        matched_ids.add(item_id)
                        break
        results.append(
            (
                doc_id,
                len(words),
                sum(covered),
                sorted(matched_ids - {None}),
                runs(covered),
            )
        )
    return results
