"""Words of whole texts as arrays of 64-bit hashes, for tasks that work on Arrow batches."""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle

# Task functions travel to executors by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
#: Lower-cases A-Z; words are then what stands between blanks, tabs and line breaks.
BLANK_SEPARATED = bytes.maketrans(_UPPER, _LOWER)
#: Lower-cases A-Z and blanks every other ASCII character that is neither a letter nor a digit.
ALPHANUMERIC = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)).translate(
    BLANK_SEPARATED) + bytes(range(128, 256))
REMEMBERED = 500_000
ROWS = 256


class WordHashes(dict):
    """The hash of each word, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None, letters: bytes) -> np.ndarray:
        """The hashes of a text's words in order; ``letters`` says what a word is."""
        words = (text or b"").translate(letters).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """The same values with their bits well spread, so that they can be compared as random numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; none for a text of fewer words."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + size]
    return mixed(out)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, so that a task holds few texts as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A column of texts as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Numpy arrays as one Arrow column of lists."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind))
