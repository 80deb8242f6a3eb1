"""Long byte strings that occur more than once in the corpus, cut out wherever they stand.

Sorting every suffix would shuffle the corpus hundreds of times over. Instead, suffixes are
sorted only at anchors: of the 200-byte strings inside each 400-byte window, the one with the
smallest hash. Equal windows have equal anchors at equal offsets, so two places that share a
window meet among the suffixes of one anchor string. Places whose whole surroundings recur need
no sorting; the others' surroundings are sorted to both sides, deep-shallow, and neighbours in
that order show how far each place matches another.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roteiro.llm.suffix_sort import common, suffix_order
from roteiro.llm.words import lists, mixed, slices, texts
from roteiro.session import stored
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 400
GRAM = WINDOW // 2
CHUNK = 1 << 20
FACTOR = 0x9E3779B97F4A7C15


class Anchors:
    """Finds anchors by rolling hashes: sums of letter values times powers of a factor."""

    def __init__(self) -> None:
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(CHUNK, FACTOR, np.uint64)])
        self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(CHUNK, pow(FACTOR, -1, 1 << 64), np.uint64)])

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of a text's anchors, hashes of the anchor strings, and of their surroundings."""
        parts = [self._chunk(text, at) for at in range(0, max(1, len(text) - WINDOW + 1), CHUNK - 4 * WINDOW)]
        found = [np.concatenate(column) for column in zip(*parts)]
        _, first = np.unique(found[0], return_index=True)
        return tuple(column[first] for column in found)

    def _chunk(self, text: bytes, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors of the windows that start in a chunk; what surrounds them is read as well."""
        begin, end = max(0, at - WINDOW), min(len(text), at + CHUNK - 2 * WINDOW)
        data = np.frombuffer(text, np.uint8, end - begin, begin)
        if len(data) < WINDOW:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        sums = np.r_[np.uint64(0), np.cumsum(self.letters[data] * self.powers[:len(data)])]
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * self.inverses[:len(data) - GRAM + 1])
        # The position in the low bits makes the leftmost of equal strings the smallest.
        low = np.uint64(CHUNK - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < GRAM + 1:
            step = min(width, GRAM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = np.unique(least & low).astype(np.int64)
        places = places[places + begin + GRAM + GRAM <= end] if end < len(text) else places
        left, right = np.maximum(places - GRAM, 0), np.minimum(places + WINDOW, len(data))
        around = mixed((sums[right] - sums[left]) * self.inverses[left] + (places - left + 1000 * (right - places)).astype(np.uint64))
        return places + begin, grams[places], around


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: every text's anchors, as lists."""
    finder = Anchors()
    for batch in slices(batches, 64):
        found = [finder.of(text or b"") for text in texts(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(lists([f[i] for f in found], pa.int64()) for i in range(3))],
                                         ["id", "places", "grams", "around"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: what stands up to half a window before each place, and a window from it on."""
    for batch in slices(batches, 64):
        rows = [(text_id, one["place"], one["gram"], text[max(0, one["place"] - GRAM):one["place"]][::-1],
                 text[one["place"]:one["place"] + WINDOW])
                for text_id, places, text in zip(batch.column("id").to_pylist(), batch.column("places").to_pylist(), texts(batch))
                for one in places]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         ["id", "place", "gram", "before", "after"])


def _furthest(order: list[int], shared: list[int], reach: list[int], across, least: int) -> list[int]:
    """For each string the longest prefix shared with one that it also matches ``across``.

    ``shared`` are common prefixes of neighbours in ``order``; both lengths together must come
    to ``least``. Going outwards from a string its common prefix only shrinks, so the first
    match is the longest; ``reach`` bounds what ``across`` can add, and ends hopeless searches.
    """
    found = [-1] * len(order)
    for rank, one in enumerate(order):
        up, down = rank, rank + 1
        above = shared[up] if up else -1
        below = shared[down] if down < len(order) else -1
        while max(above, below) >= 0 and max(above, below) + reach[one] >= least:
            length = max(above, below)
            if above >= below:
                up -= 1
                other = order[up]
                above = min(above, shared[up]) if up else -1
            else:
                other = order[down]
                down += 1
                below = min(below, shared[down]) if down < len(order) else -1
            if length + across(one, other) >= least:
                found[one] = length
                break
    return found


def _nearest(order: list[int], shared: list[int]) -> list[int]:
    """For each string the longest prefix that it shares with any other."""
    out = [0] * len(order)
    for rank, one in enumerate(order):
        out[one] = max(shared[rank] if rank else 0, shared[rank + 1] if rank + 1 < len(order) else 0)
    return out


def matched(before: list[bytes], after: list[bytes]) -> list[tuple[int, int] | None]:
    """How far each place's repeated windows reach before and after it; None without any.

    ``before`` is read backwards. A window is repeated when one other place agrees on both its parts.
    """
    backwards, forwards = suffix_order(before), suffix_order(after)
    reach_back, reach_on = _nearest(*backwards), _nearest(*forwards)
    back = _furthest(*backwards, reach_on, lambda a, b: common(after[a], after[b]), WINDOW)
    on = _furthest(*forwards, reach_back, lambda a, b: common(before[a], before[b]), WINDOW)
    return [(b, o) if b >= 0 else None for b, o in zip(back, on)]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the repeated stretch around each place; the rows of an anchor string follow one another."""
    gram, rows = None, []

    def flushed() -> pa.RecordBatch:
        found = matched([r["before"] for r in rows], [r["after"] for r in rows])
        spans = [(r["id"], r["place"] - f[0], r["place"] + f[1]) for r, f in zip(rows, found) if f]
        return pa.RecordBatch.from_arrays([pa.array([s[i] for s in spans], pa.int64()) for i in range(3)], ["id", "start", "end"])

    for batch in slices(batches, 4096):
        for row in batch.to_pylist():
            if row["gram"] != gram:
                if len(rows) > 1:
                    yield flushed()
                gram, rows = row["gram"], []
            rows.append(row)
    if len(rows) > 1:
        yield flushed()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: each text without its repeated stretches, and how much went."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in slices(batches, 64):
        rows = []
        for text, spans in zip(texts(batch), batch.column("spans").to_pylist()):
            text, kept, at, runs = text or b"", [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > at or not runs:
                    kept.append(text[at:span["start"]])
                    runs += 1
                at = max(at, span["end"])
            left = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))], names)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each text, by its hash ``id``, the ``spans`` (start, end) covered by repeated windows."""
    source = docs.where(F.length(F.col("text").cast("binary")) >= WINDOW).select(F.xxhash64("text").alias("id"), "text")
    found = source.mapInArrow(_anchored, "id bigint, places array<bigint>, grams array<bigint>, around array<bigint>").select(
        "id", F.explode(F.arrays_zip("places", "grams", "around")).alias("a")).select(
        "id", F.col("a.places").alias("place"), F.col("a.grams").alias("gram"), F.col("a.around").alias("around"))
    same = Window.partitionBy("gram", "around")
    counted = found.select("*", F.count(F.lit(1)).over(Window.partitionBy("gram")).alias("places"), F.count(F.lit(1)).over(same).alias("copies"),
                           F.row_number().over(same.orderBy("id", "place")).alias("copy")).where("places > 1")
    anchors = stored(counted, "repeated-anchors")

    # One copy stands for all places with the same surroundings when others are matched with it,
    # and one row for all copies of a text.
    sorted_ones = anchors.where("copies < places AND copy = 1").groupBy("id").agg(F.collect_list(F.struct("place", "gram")).alias("places"))
    around = source.dropDuplicates(["id"]).join(sorted_ones, "id").mapInArrow(_surroundings, "id bigint, place bigint, gram bigint, before binary, after binary")
    partly = around.repartition("gram").sortWithinPartitions("gram").mapInArrow(_repeats, "id bigint, start bigint, end bigint")
    wholly = anchors.where("copies > 1").select("id", F.greatest(F.col("place") - GRAM, F.lit(0)).alias("start"),
                                                (F.col("place") + WINDOW).alias("end"))
    return wholly.unionByName(partly).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without the bytes of 400-byte strings that start elsewhere too.

    Texts are UTF-8 bytes; "elsewhere" is any other place of any row, the same text included,
    and strings are judged on the texts as given. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept``, the bytes that remain, which may begin or end
    within a character.

    Null texts are empty; texts under 400 bytes stay whole. Equal rows lose everything from
    400 bytes on, since each repeats the other.
    """
    spans = repeated_spans(docs).withColumnRenamed("id", "_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(spans, F.xxhash64("text") == F.col("_id"), "left").drop("_id").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages leave of every text of the documents table."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
