"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept, and its result is written as
Parquet before the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roteiro.llm.decontamination import without_contaminated
from roteiro.llm.language_id import in_known_language
from roteiro.llm.line_dedup import without_repeated_lines
from roteiro.llm.ngram_join import one_of_each_group
from roteiro.llm.packing import pack
from roteiro.session import stored
from roteiro.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are in none of the corpus's languages, and those without letters."""
    return in_known_language(docs)


def lines_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that repeat an earlier line out of the texts; every document stays."""
    return without_repeated_lines(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest doc_id."""
    return one_of_each_group(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark table."""
    return without_contaminated(spark, docs, tables_dir)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences beside documents like them."""
    return pack(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", lines_once),
    ("near-duplicate removal", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table; returns the pieces of the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
