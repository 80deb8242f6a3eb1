"""The stages in a row: what they must drop goes, clean documents reach the sequences."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    english, german = "the and with house from tree where".split(), "der und mit Haus aus Baum wo".split()
    sentence = lambda words, n: " ".join(rng.choice(words) + rng.choice(["", "s", "er", "ly"]) for _ in range(n))
    docs = [(i, "\n".join(sentence(english if i % 2 else german, 30) for _ in range(3)), "en" if i % 2 else "de", "src", 0) for i in range(80)]
    item = sentence(english, 25)
    near = docs[3][1].rsplit(" ", 1)[0] + " changed"
    docs += [(100, "12345 67 !?", None, "src", 0), (101, None, "en", "src", 0), (102, near, "en", "src", 0),
             (103, sentence(english, 20) + " " + item, "en", "src", 0), (104, docs[5][1].split("\n")[0] + "\n" + sentence(english, 40), "en", "src", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    current, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = current.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, folder)
        rows = {r.doc_id: r.text for r in current.collect()}
        assert current.columns == columns
        seen.append(rows)
    language, lines, groups, clean = seen
    assert set(range(80)) | {102, 103, 104} == set(language)
    assert set(lines) == set(language) and "\n" not in lines[104] and lines[7] == language[7]
    assert set(lines) - set(groups) <= {102}
    assert set(groups) - set(clean) == {103}

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(clean)


def test_real_documents_mostly_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.known_languages(spark, docs, sf0001)
    assert kept.count() >= 0.97 * docs.count()
