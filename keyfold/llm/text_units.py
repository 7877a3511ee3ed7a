"""Vectorised pieces shared by the text operators: texts of an Arrow batch as one byte buffer,
cut into units that a byte-level BPE encodes independently.

A unit starts, for instance, at a space that follows a character other than white space. The split
pattern of these vocabularies never lets a pre-token reach across such a place, so the ids of a text
are the ids of its units in order. Units repeat a lot, so each distinct one is encoded once and its ids are copied.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes, so memory follows the longest text and not
# the number of rows in a batch.
RUN_BYTES = 12 << 20


def runs_of_rows(batch: pa.RecordBatch, column: str, run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``column`` holds about ``run_bytes`` of text, one row at least."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + run_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one uint8 array, and the n + 1 places where they start. NULL counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1 + texts.offset)[texts.offset :]
    places = places.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[places[0] : places[-1]], places - places[0]


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_VISIBLE = _table(bytes(range(0x21, 0x7F)))
_LETTER = _table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _VISIBLE & ~_LETTER & ~_table(b"0123456789")


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units start in ``data``: at each text's start, at a space or line break after a
    character that is certainly not white space, at punctuation after a letter, and at a letter
    after a single line break."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        solid, letter = _VISIBLE[data], _LETTER[data]
        high = np.flatnonzero(data[:-1] >= 0x80)
        high = high[(data[high + 1] == 0x20) | (data[high + 1] == 0x0A)]
        # Unicode's white space ends after C2 or after a lead byte E1, E2 or E3; letters that
        # share the ending only make a unit longer.
        two, three = data[np.maximum(high - 1, 0)], data[np.maximum(high - 2, 0)]
        solid[high] = (two != 0xC2) & ((three < 0xE1) | (three > 0xE3))
        line = data == 0x0A
        cut[1:-1] = solid[:-1] & ((data[1:] == 0x20) | line[1:]) | letter[:-1] & _PUNCTUATION[data[1:]]
        cut[2:-1] |= solid[:-2] & line[1:-1] & letter[2:]
    cut[offsets[:-1]] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def coded_units(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct units as binary values, each unit's index among them, and per text the place
    (n + 1 of them) where its units start."""
    starts = unit_starts(data, offsets)
    bounds = np.append(starts, len(data)).astype(np.int32)
    units = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    codes = units.indices.to_numpy(zero_copy_only=False)
    return units.dictionary, codes, np.searchsorted(starts, offsets)


def spread(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``flat`` holds one run per code, ``lengths`` long. The runs of ``codes`` in order, and the
    n + 1 places where each starts."""
    begins = np.cumsum(lengths) - lengths
    each = lengths[codes]
    places = np.concatenate(([0], np.cumsum(each)))
    take = np.arange(places[-1]) + np.repeat(begins[codes] - places[:-1], each)
    return flat[take], places


class UnitEncoder:
    """Ids of text units, each distinct unit encoded once and remembered up to a bound.

    ``encode_many`` gives the ids of each of a list of texts. ``id_bytes`` holds the number of
    bytes behind each id; with it, words are encoded as one long text and told apart afterwards."""

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]], id_bytes: np.ndarray, remember: int = 500_000):
        self._encode_many = encode_many
        self._id_bytes = id_bytes
        self._remember = remember
        self._known: dict[bytes, bytes] = {}

    def _learn(self, units: list[bytes]) -> None:
        words, others = [], []
        for unit in units:
            (words if unit[:1] == b" " and unit[1:].decode().isalpha() else others).append(unit)
        for unit, ids in zip(others, self._encode_many([u.decode() for u in others]), strict=True):
            self._known[unit] = np.array(ids, np.uint32).tobytes()
        if words:
            ids = np.array(self._encode_many([b"".join(words).decode()])[0], np.uint32)
            ends = np.cumsum([len(w) for w in words])
            stops = (np.searchsorted(np.cumsum(self._id_bytes[ids]), ends) + 1) * 4
            data, start = ids.tobytes(), 0
            for unit, stop in zip(words, stops.tolist(), strict=True):
                self._known[unit] = data[start:stop]
                start = stop

    def ids_of(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units one after another, and how many each has."""
        if len(self._known) > self._remember:
            self._known = {}
        known = self._known
        if new := [u for u in units if u not in known]:
            self._learn(new)
        found = [known[u] for u in units]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), lengths

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        data, offsets = text_bytes(texts)
        units, codes, firsts = coded_units(data, offsets)
        flat, lengths = self.ids_of(units.to_pylist())
        start = 0
        while start < len(texts):  # a few MB of ids at a time
            stop = int(np.searchsorted(firsts, firsts[start] + 500_000, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            ids, places = spread(flat, lengths, codes[firsts[start] : firsts[stop]])
            bounds = places[firsts[start : stop + 1] - firsts[start]].tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield ids[a:b]
            start = stop


@lru_cache(maxsize=2)
def library_encoder(tokenizer_file: str) -> UnitEncoder:
    """An encoder for a byte-level BPE file of the tokenizers library, without special tokens.
    The strings of special tokens inside a text count as ordinary text. A Python worker keeps it
    from task to task."""
    os.environ["RAYON_NUM_THREADS"] = "1"  # Spark runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():  # the file writes each byte as one character
        id_bytes[number] = len(token)

    def encode_many(units: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    return UnitEncoder(encode_many, id_bytes)
