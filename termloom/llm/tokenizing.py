"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from termloom.llm import arrays
from termloom.llm.arrays import Batches, Texts
from termloom.llm.frames import column, share
from termloom.plans.partitioning import repartition_if_few_files

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 20
_CACHE_BYTES = 32 << 20
_LETTERS = bytes(byte for byte in range(128) if bytes([byte]).isalpha())
# Punctuation that marks a word boundary when it follows a letter.
_MARKS = b".,;:!?#$%&*"
_PROBE = (
    "One two,  three.\n\tFour!? It's 5.50 e.g. here: café;x\r\n\x0b\x0cend#a$b%c&d*e "
)


class _WordCache:
    """Cache of token ids by word, stored in flat arrays that use a quarter of a dict's memory."""

    def __init__(self):
        # A sentinel with the maximum hash keeps searches in bounds. Words are never empty, so
        # none matches it.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words, calling ``encode`` only for cache misses."""
        self._make_room()
        hashes = arrays.hash_words(arrays.flatten(words))
        positions = self._hashes.searchsorted(hashes)
        rows, words = self._rows[positions], words.cast(pa.large_binary())
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        rows[misses] = len(self._words) + np.arange(len(misses))
        miss_batches = [
            words.take(misses[i : i + 1000]) for i in range(0, len(misses), 1000)
        ]
        self._words = pa.concat_arrays([self._words, *miss_batches])
        self._ids = pa.concat_arrays([self._ids, *map(encode, miss_batches)])
        misses = misses[np.argsort(hashes[misses])]
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._ids.take(rows)

    def _make_room(self) -> None:
        """Evict the newer half until the cache fits, since frequent words are cached early."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            size = len(self._words) // 2
            keep_mask = self._rows < size
            self._words, self._ids = self._words[:size], self._ids[:size]
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]


class Encoder:
    """Batch tokenizer. When broadcast, it reuses its word cache across tasks."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._cache = _WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Texts:
        """Return the token ids of each text as bytes."""
        if self._by_word:
            return self._encode_by_word(arrays.flatten(texts))
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = (
            np.array(encode(text.decode()).ids, ID_TYPE) for text in texts.to_pylist()
        )
        return arrays.flatten(pa.array(map(np.ndarray.tobytes, ids), pa.binary()))

    def _encode_by_word(self, texts: Texts) -> Texts:
        punct_indices = np.flatnonzero(arrays.byte_membership_mask(texts.data, _MARKS))
        breaks = punct_indices[
            arrays.byte_membership_mask(texts.data[punct_indices - 1], _LETTERS)
        ]
        words, doc_offsets = arrays.split_words(texts, arrays.NON_WHITESPACE, breaks)
        words = words.to_arrow().dictionary_encode()
        ids_by_word = self._cache.look_up(words.dictionary, self._encode_words)
        ids = arrays.flatten(ids_by_word.take(words.indices))
        return Texts(ids.data, ids.offsets[doc_offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).view(np.uint8)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return Texts(ids, offsets * ID_TYPE.itemsize).to_arrow().cast(pa.large_binary())


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    piece_tokens: int = 2048,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``piece_tokens`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``.
    ``end_id`` is appended to every document, so a null or empty text yields a single one-token
    piece. Input rows are not deduplicated. ``ids`` holds little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` format and is broadcast to the
    executors. Set ``by_word`` if the tokenizer drops whitespace and never merges a letter with
    the punctuation after it. Each worker then encodes a word only once, which is about 10x faster.
    """
    if piece_tokens < 1:
        raise ValueError(f"piece_tokens must be positive, got {piece_tokens}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _supports_per_word_encoding(tokenizer_json):
        raise ValueError(
            f"{tokenizer_file} depends on the context of words; unset by_word"
        )
    encoder = share(docs.sparkSession, Encoder(tokenizer_json, by_word))
    text = F.make_valid_utf8(F.coalesce(column(text_column), F.lit(""))).cast("binary")
    texts = repartition_if_few_files(
        docs.select(column(id_column).alias("doc_id"), text.alias("text"))
    )
    piece_fields = StructType.fromDDL(
        "start long, length long, ids binary, doc_tokens long"
    )
    schema = StructType([texts.schema["doc_id"], *piece_fields])
    return texts.mapInArrow(
        partial(_tokenize_and_split, encoder, end_id, piece_tokens), schema
    )


def _supports_per_word_encoding(tokenizer_json: str) -> bool:
    probe = pa.array([_PROBE.encode()])
    expected, actual = (
        Encoder(tokenizer_json, by_word).encode(probe) for by_word in (False, True)
    )
    return np.array_equal(expected.data, actual.data)


def _tokenize_and_split(
    encoder: Broadcast, end_id: int, piece_tokens: int, batches: Batches
) -> Batches:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        encoded = encoder.value.encode(batch["text"])
        doc_offsets = encoded.offsets // ID_TYPE.itemsize
        ids = np.insert(encoded.data.view(ID_TYPE), doc_offsets[1:], end_id)
        doc_tokens = np.diff(doc_offsets) + 1
        row, piece_index = arrays.expand_runs(-(-doc_tokens // piece_tokens))
        start = piece_index * piece_tokens
        length = np.minimum(doc_tokens[row] - start, piece_tokens)
        pieces = Texts(
            ids.view(np.uint8), arrays.sizes_to_offsets(length) * ID_TYPE.itemsize
        )
        columns = (
            batch["doc_id"].take(row),
            start,
            length,
            pieces.to_arrow(),
            doc_tokens[row],
        )
        yield pa.record_batch(
            list(columns), ["doc_id", "start", "length", "ids", "doc_tokens"]
        )
