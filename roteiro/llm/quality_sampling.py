"""A sample of the corpus that resembles its good documents, by importance resampling.

Two generative models give the probability of every hashed word and pair of words: one of the
texts labelled as good, one of all texts. A document's importance weight is how much likelier
the first model finds it. Adding Gumbel noise to the logarithms of the weights and taking the
largest sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.llm.words import WordHashes, grams, mixed, slices, texts
from roteiro.operators.quantiles import exact_quantile
from roteiro.session import stored
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns for hashed words and for pairs of words; good texts that each is taken to have had beforehand.
COLUMNS = 1 << 18
PRIOR = np.repeat([2.0, 20.0], COLUMNS)
#: The most good documents that the first model is fitted on.
SAMPLE = 20_000


def features(known: WordHashes, text: bytes | None) -> np.ndarray:
    """The column of each word and of each pair of neighbouring words, as written."""
    words = known.of(text, None)
    size = np.uint64(COLUMNS)
    return np.concatenate([mixed(words) % size, grams(words, 2) % size + size]).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: how often each feature occurs in good texts and in all."""
    known, good, everything = WordHashes(), np.zeros(2 * COLUMNS, np.int64), np.zeros(2 * COLUMNS, np.int64)
    for batch in slices(batches):
        for text, is_good in zip(texts(batch), batch.column("good").to_pylist()):
            found = features(known, text)
            np.add.at(everything, found, 1)
            if is_good:
                np.add.at(good, found, 1)
    at = np.flatnonzero(everything)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(good[at]), pa.array(everything[at])], ["feature", "good", "everything"])


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """For each feature, the logarithm of its probability in good texts over that in all texts.

    ``good`` holds the ids of at most ``SAMPLE`` documents, few enough for every executor.
    Features that are rare get ratios near one, since few good texts could have held them.
    """
    flags = F.broadcast(good.select("doc_id", F.lit(True).alias("good")))
    flagged = docs.select("doc_id", "text").join(flags, "doc_id", "left").select("text", "good")
    totals = flagged.mapInArrow(_counted, "feature bigint, good bigint, everything bigint").groupBy("feature").agg(
        F.sum("good").alias("good"), F.sum("everything").alias("everything")).toArrow()
    counts = np.zeros((2, 2 * COLUMNS))
    counts[:, totals["feature"].to_numpy()] = totals["good"].to_numpy(), totals["everything"].to_numpy()
    expected = counts[1] * counts[0].sum() / max(1.0, counts[1].sum())
    return np.log((counts[0] + PRIOR) / (expected + PRIOR)).astype(np.float32)


def _weighed(ratios: np.ndarray):
    """Task: the logarithm of each document's importance weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            found = [features(known, text) for text in texts(batch)]
            weights = [float(ratios[f].sum(dtype=np.float64)) if len(f) else None for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("uniform"), pa.array(weights, pa.float64())],
                                             ["doc_id", "uniform", "log_weight"])
    return run


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """A sample of ``docs`` weighted towards documents like the good ones.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` ``doc_id``, ``quality`` and ``toxic``,
    where good is quality 1 and toxic 0 in all of a document's rows. ``share`` is the part of
    the documents to draw; by default the part that is good among those labelled. The model of
    good texts is fitted on at most ``SAMPLE`` of them, that of all texts on every row. Returns
    ``doc_id``, ``log_weight`` and ``score`` (the noisy weight) of each drawn document.

    Documents without words are never drawn. Rows with equal ids and texts have equal scores
    and are drawn together. The noise comes from a hash, so a repeated run draws the same
    sample. Without labels all weights are one, and the default share is everything.
    """
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.coalesce(F.min("quality"), F.lit(0)) == 1).alias("fine"), (F.coalesce(F.max("toxic"), F.lit(0)) == 0).alias("clean"))
    judged = judged.select("doc_id", (F.col("fine") & F.col("clean")).alias("good"))
    known = judged.agg(F.avg(F.col("good").cast("int")).alias("share"), F.count_if("good").alias("n")).first()
    if share is None:
        share = 1.0 if known.share is None else known.share
    # Hashes are evenly spread, so this bound leaves about half as many ids again as are needed.
    order = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    bound = min(3 * SAMPLE * (1 << 62) // max(1, known.n), (1 << 63) - 1)
    good = judged.where("good").select("doc_id", order.alias("order")).where(F.col("order") <= bound).orderBy("order").limit(SAMPLE)
    ratios = log_ratios(docs, good)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text", uniform.alias("uniform")).mapInArrow(
        _weighed(ratios), f"doc_id {kind}, uniform double, log_weight double").where("log_weight IS NOT NULL")
    scored = stored(weighed.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("uniform"))).alias("score"),
                                   F.lit(0).alias("all")), "importance-weights")
    if share >= 1:
        return scored.drop("all")
    least = exact_quantile(scored, ["all"], "score", 1 - share, "least").first()
    return scored.where(F.col("score") > (least.least if least else 0.0)).drop("all")


def sampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part of the whole documents table that resembles its good documents."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
