"""The language of whole texts, by a sparse linear model on character n-grams.

Every run of one to three characters is hashed to one of ``FEATURES`` columns and weighted by
TF-IDF; document frequencies come from all labelled documents. A multinomial logistic
regression learns from a bounded sample of them with follow-the-regularised-leader updates,
whose L1 part leaves most weights at zero. A temperature fitted on documents kept out of that
training makes the scores honest probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.llm.words import slices, texts
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = 1 << 15
ORDERS = 3
CHUNK = 1 << 20
#: The most labelled documents that the model is fitted on.
SAMPLE = 4000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001
UNKNOWN = "und"


def features(text: bytes | None) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-cased text; runs of non-letters are one blank."""
    counts = np.zeros(FEATURES, np.int64)
    whole = (text or b"").decode("utf-8", "replace")
    for at in range(0, len(whole), CHUNK):  # bounds the memory of very long texts
        codes = np.frombuffer(whole[at:at + CHUNK + ORDERS - 1].lower().encode("utf-32-le", "replace"), np.uint32)
        other = _not_letters(codes)
        codes = np.where(other, np.uint32(32), codes)[~(other & np.r_[False, other[:-1]])]
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, ORDERS + 1):
            size = min(len(codes) - n + 1, CHUNK)
            if size <= 0:
                break
            grams = (grams[:len(codes) - n + 1] + codes[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
            counts += np.bincount(grams[:size] >> np.uint32(32 - 15), minlength=FEATURES)
    return counts


def _not_letters(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is no letter; each that occurs is looked up once."""
    kinds, which = (np.unique(codes, return_inverse=True) if len(codes) and codes.max() > 0xFFFF
                    else _small_codes(codes))
    return np.array([not chr(c).isalpha() for c in kinds], bool)[which] if len(codes) else np.zeros(0, bool)


def _small_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    seen = np.bincount(codes, minlength=1) > 0
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: in how many of its documents each feature occurs."""
    totals, rows = np.zeros(FEATURES, np.int64), 0
    for batch in slices(batches):
        for text in texts(batch):
            totals += features(text) > 0
            rows += 1
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[np.arange(FEATURES), -1]), pa.array(np.r_[totals, rows])], ["feature", "n"])


class LanguageModel:
    """Weights by feature and language, with the IDF of each feature and the temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((FEATURES, len(languages)))

    def vector(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """The features that occur and their TF-IDF weights, of length one together."""
        counts = features(text)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at.astype(np.int32), (values / max(np.linalg.norm(values), 1e-9)).astype(np.float32)

    def probabilities(self, at: np.ndarray, values: np.ndarray, temperature: float) -> np.ndarray:
        scores = values @ self.weights[at] / temperature
        powers = np.exp(scores - scores.max())
        return powers / powers.sum()

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, str]]) -> None:
        """FTRL-proximal updates, one vector at a time; every fifth of a language only sets the temperature."""
        held, learnt, seen = [], [], [0] * len(self.languages)
        for at, values, lang in rows:
            label = self.languages.index(lang)
            seen[label] += 1
            (learnt if seen[label] % 5 else held).append((at, values, label))
        held = held or learnt
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for epoch in range(EPOCHS):
            for i in np.random.default_rng(epoch).permutation(len(learnt)):
                at, values, label = learnt[i]
                error = self.probabilities(at, values, 1.0)
                error[label] -= 1
                step = values[:, None] * error
                old = n[at]
                n[at] = new = old + step ** 2
                z[at] += step - (np.sqrt(new) - np.sqrt(old)) / ALPHA * self.weights[at]
                self.weights[at] = np.where(np.abs(z[at]) <= L1, 0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(new)) / ALPHA + L2))
        choices = np.geomspace(0.05, 20, 60)
        losses = [sum(-np.log(self.probabilities(at, values, t)[label] + 1e-12) for at, values, label in held) for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; texts without letters have none."""
        if not self.languages or not any(map(str.isalpha, (text or b"").decode("utf-8", "replace"))):
            return UNKNOWN, 0.0
        found = self.probabilities(*self.vector(text), self.temperature)
        return self.languages[int(found.argmax())], float(found.max())


def held_out(doc_id: Column) -> Column:
    """The quarter of documents, by id, that no model learns from; those without an id are among them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def _shares(counts: dict[str, int], sample: int) -> dict[str, float]:
    """The share of each language's documents to learn from: a tenth of the sample is spread evenly."""
    total, least = sum(counts.values()), max(1, sample // (10 * max(1, len(counts))))
    rest = max(0, sample - least * len(counts))
    return {lang: 1.0 if total <= sample else min(1.0, least / n + rest / total) for lang, n in counts.items()}


def _vectors(model: LanguageModel):
    """Task: the vector of each text, whose size is bounded however long the text is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.vector(text) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([*batch.select(["lang", "rank", "_order"]).columns, *(
                pa.array([v[i].tobytes() for v in found], pa.binary()) for i in range(2))], ["lang", "rank", "_order", "at", "weights"])
    return run


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model of the languages in column ``lang``, from documents that are not held out.

    Document frequencies cover all of those documents. The weights are fitted on at most
    ``sample`` of them, of any length, drawn by hashes of id and text. Rare languages have a
    larger share of theirs drawn, or all.
    """
    order = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("text", "lang", order.alias("_order"))
    counts = dict(sorted(tuple(r) for r in labelled.groupBy("lang").count().collect()))
    counted = labelled.select("text").mapInArrow(_frequencies, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counted["feature"].to_pylist(), counted["n"].to_pylist()))
    total = found.pop(-1, 0)
    frequencies = np.zeros(FEATURES)
    frequencies[list(found)] = list(found.values())
    model = LanguageModel(list(counts), np.log((1 + total) / (1 + frequencies)) + 1)
    if total:
        shares = F.create_map(*[F.lit(x) for pair in _shares(counts, sample).items() for x in pair])[F.col("lang")]
        rank = F.when(shares == 1, 0.0).otherwise(F.col("_order") / float(1 << 63) / shares)
        # Hashes are evenly spread, so this bound leaves about half as many rows again as are needed.
        near = labelled.where(F.col("text").isNotNull()).select("text", "lang", "_order", rank.alias("rank")).where("rank <= 1.5")
        drawn = near.mapInArrow(_vectors(model), "lang string, rank double, _order bigint, at binary, weights binary")
        picked = drawn.orderBy("rank", "_order").limit(sample).collect()
        model.fit([(np.frombuffer(r["at"], np.int32), np.frombuffer(r["weights"], np.float32), r["lang"]) for r in picked])
    return model


def _predicted(model: LanguageModel):
    """Task: the language of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = zip(*map(model.predict, texts(batch)))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "held_out"]).columns, pa.array(names), pa.array(scores, pa.float64())],
                                             ["doc_id", "held_out", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs`` (columns ``doc_id`` and ``text``; others ignored).

    Returns ``doc_id``, ``held_out`` (whether training must not use the document),
    ``lang_pred`` and ``score``, its probability. Null texts, texts without letters, and all
    texts when the model knows no language are ``und`` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        _predicted(model), f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the whole documents table."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(docs, train(docs))


def in_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are in one of the corpus's languages with probability ``least``."""
    unknown = identify(docs, train(docs)).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least)).select(
        F.col("doc_id").alias("_unknown")).distinct()
    return docs.join(unknown, F.col("doc_id").eqNullSafe(F.col("_unknown")), "left_anti")
