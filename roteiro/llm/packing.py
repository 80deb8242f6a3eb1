"""Documents packed into token sequences, each beside documents like itself.

A document's hashed word counts are projected to three dimensions, and its cell there is
numbered along a Hilbert curve, on which near numbers mean near cells. Spark sorts the corpus
by that number in ranges; every range is then tokenised and cut into full sequences as it
streams by. What remains at a range's end is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roteiro.llm.words import slices, texts
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 4096
END = 2
VECTOR = 512
DIMENSIONS, BITS = 3, 16
TOKENIZER = "word_bpe_49k.json"
REMEMBERED = 800_000
#: The characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def hilbert_number(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (rows of coordinates below 2**bits) on a Hilbert curve.

    From the highest bit down, each coordinate's bit either inverts the lower bits of the
    first coordinate or swaps them with its own, which turns every sub-cube the right way;
    the Gray code of the turned coordinates is then read bit by bit.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            inverts = (x[i] >> bit) & 1 == 1
            swap = np.where(inverts, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverts, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    number = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(len(x)):
            number = number << 1 | (x[i] >> bit) & 1
    return number


def curve_numbers(found: list[bytes | None]) -> np.ndarray:
    """The Hilbert number of each text; texts made of like words get near numbers.

    A text's vector counts its four-byte strings by hash.
    """
    counts = np.zeros((len(found), VECTOR))
    for row, text in zip(counts, found):
        for at in range(min(4, len(text or b"") - 3)):
            strings = np.frombuffer(text, "<u4", (len(text) - at) // 4, at)
            row += np.bincount(strings * np.uint32(0x9E3779B1) >> np.uint32(23), minlength=VECTOR)
    lengths = np.linalg.norm(counts, axis=1, keepdims=True)
    directions = np.random.default_rng(0).standard_normal((VECTOR, DIMENSIONS))
    placed = 0.5 + 0.5 * np.tanh(0.8 * (counts / np.maximum(lengths, 1)) @ directions)
    return hilbert_number(np.minimum(placed * (1 << BITS), (1 << BITS) - 1), BITS)


def _curve_number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        parts = [column.slice(at, 256).cast(pa.binary()).to_pylist() for at in range(0, len(column), 256)]
        yield pa.array(np.concatenate([curve_numbers(part) for part in parts] or [np.zeros(0, np.int64)]), pa.int64())


class WordIds:
    """Token ids of words as little-endian 32-bit numbers, remembered for a bounded number of words.

    The tokenizer drops white space and never joins what it separates, so a text's ids are
    those of its words in order.
    """

    def __init__(self, definition: str):
        self.definition, self.tokenizer, self.known = definition, None, {}

    def __reduce__(self):
        return WordIds, (self.definition,)

    def plain(self, word: str) -> list[int] | None:
        """The ids of a lower-case word of letters, straight from the vocabulary's merges.

        Normalising and splitting, most of the tokenizer's time, would leave such a word as it is.
        """
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            return [token.id for token in self.merges.tokenize(letters)]
        return None

    def learn(self, words: set[bytes]) -> None:
        """Tokenise words that are not remembered."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.merges = self.tokenizer.model
            self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ".,"}
        for word in words:
            text = word.decode("utf-8", "replace")
            mark = self.marks.get(text[-1], [])
            ids = self.plain(text[:-1] if mark else text)
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids if ids is None else ids + mark
            self.known[word] = array("I", ids).tobytes()

    def of(self, text: bytes | None) -> bytes:
        text = text or b""
        # Case never matters to this tokenizer, except in the names of its special tokens.
        words = (text if b"<|" in text else text.lower()).split()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if new := set(words).difference(self.known):
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))


def sequences(documents: Iterator[tuple[object, bytes]], length: int) -> Iterator[tuple]:
    """Cut documents, given as (id, ids of four bytes each), into full sequences in order.

    Yields (doc_id, start, length, crc32, tokens of the document, sequence, offset) a piece.
    """
    waiting, held, number = [], 0, 0

    def cut(size: int) -> Iterator[tuple]:
        nonlocal waiting, held, number
        offset = 0
        while offset < size:
            doc_id, start, ids = waiting[0]
            take = min(size - offset, len(ids) // 4 - start)
            yield doc_id, start, take, zlib.crc32(memoryview(ids)[4 * start:4 * (start + take)]), len(ids) // 4, number, offset
            offset += take
            if start + take == len(ids) // 4:
                waiting.pop(0)
            else:
                waiting[0] = (doc_id, start + take, ids)
        held -= size
        number += 1

    for doc_id, ids in documents:
        waiting.append((doc_id, 0, ids))
        held += len(ids) // 4
        while held >= length:
            yield from cut(length)
    while held:
        yield from cut(1 << (held.bit_length() - 1))


def _packed(words: Broadcast, length: int):
    """Task: the pieces of one range of the curve.

    A broadcast value stays in a Python worker, so words remembered there serve later tasks.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = words.value, array("I", [END]).tobytes()
        first = TaskContext.get().partitionId() << 40
        kind = pa.null()

        def documents() -> Iterator[tuple[object, bytes]]:
            nonlocal kind
            for batch in slices(batches):
                kind = batch.column("doc_id").type
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                    yield doc_id, known.of(text) + end

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            columns[5] = [first + n for n in columns[5]]
            return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)], names)

        rows = []
        for row in sequences(documents(), length):
            rows.append(row)
            if len(rows) == 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)
    return run


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens (a power of two).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    path of a definition for the ``tokenizers`` library, on the driver; by default the word
    tokenizer in the folder named by ``TOKENIZER_DIR``. A document is its text's ids and one
    end id. Returns, for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is the end id alone. Repeated rows are packed each, side by side. An
    empty table gives no rows. Equal texts are neighbours on the curve and are spread by id.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    numbered = docs.select("doc_id", "text", F.arrow_udf(_curve_number, "bigint")("text").alias("number"))
    along = numbered.repartitionByRange("number", "doc_id").sortWithinPartitions("number", "doc_id")
    words = docs.sparkSession.sparkContext.broadcast(WordIds(definition))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return along.select("doc_id", "text").mapInArrow(
        _packed(words, length), f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table as token sequences."""
    return pack(read_table(spark, tables_dir, "documents"))
