"""Tables that grow by appending: each version lists the folders that hold its rows.

A version adds one folder to those of the version before, so a delivery writes only its new
rows. When a version would have more than ``MOST_FOLDERS``, its rows are gathered in one. The list
of versions is one small file, replaced at once, so readers see whole versions only.

Many deliveries can be committed at once, each as a version of its own: their rows share a folder
and carry the label of their delivery, and a version reads the rows up to its label.
"""

from __future__ import annotations

import json
import uuid
from typing import NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.sinks.files import POINTER, delete_folder, path_exists, point, read_text

MOST_FOLDERS = 8
LABEL = "_label"

#: Folders written by this process; only these are ever deleted.
_written: set[str] = set()


class Version(TypedDict):
    """``label`` says when the version was committed, such as ``2023-07``; labels sort by time.

    With ``until``, only those rows of the last folder belong to it whose label is not later.
    """

    label: str
    folders: list[str]
    until: NotRequired[str]


def versions(spark: SparkSession, base: str) -> list[Version]:
    """All versions of a table, oldest first; the last is current."""
    pointer = f"{base.rstrip('/')}/{POINTER}"
    return json.loads(read_text(spark, pointer)) if path_exists(spark, pointer) else []


def read_version(spark: SparkSession, base: str, version: Version | None = None) -> DataFrame | None:
    """The rows of a version, by default the current one; None before the first."""
    known = versions(spark, base)
    if not known:
        return None
    version = version or known[-1]
    paths = [f"{base.rstrip('/')}/{folder}" for folder in version["folders"]]
    if "until" not in version:
        return spark.read.parquet(*paths).drop(LABEL)
    rows = spark.read.parquet(paths[-1]).where(F.col(LABEL) <= version["until"]).drop(LABEL)
    return spark.read.parquet(*paths[:-1]).drop(LABEL).unionByName(rows) if paths[1:] else rows


def _write(rows: DataFrame, base: str) -> str:
    name = f"rows-{uuid.uuid4().hex}"
    _written.add(f"{base.rstrip('/')}/{name}")
    rows.write.option("compression", "zstd").parquet(f"{base.rstrip('/')}/{name}")
    return name


def append_version(rows: DataFrame, base: str, label: str, most_folders: int = MOST_FOLDERS) -> DataFrame:
    """Commit a version that holds the current one's rows and ``rows``; returns it.

    The same ``label`` as before replaces the last version, which is how a repeated delivery
    leaves the list as it is.
    """
    return append_versions(rows, base, [label], most_folders)


def append_versions(rows: DataFrame, base: str, labels: list[str], most_folders: int = MOST_FOLDERS) -> DataFrame:
    """Commit one version for each of ``labels``, given in order, with a single write; returns the last.

    With several labels, ``rows`` needs the column ``_label``: the first version that holds the row.
    """
    spark, known = rows.sparkSession, versions(rows.sparkSession, base)
    before = known[-1]["folders"] if known else []
    name = _write(rows, base)
    folders = before + [name]
    if before and spark.read.parquet(f"{base.rstrip('/')}/{name}").isEmpty():
        folders = before
    added = [Version(label=label, folders=folders) if folders == before else Version(label=label, folders=folders, until=label)
             for label in labels[:-1]]
    if len(folders) > most_folders:
        folders = [_write(read_version(spark, base, Version(label=labels[-1], folders=folders)), base)]
    kept = known[:-1] if known and known[-1]["label"] == labels[0] else known
    point(spark, base, json.dumps(kept + added + [Version(label=labels[-1], folders=folders)]))
    return read_version(spark, base)


def remove_versions(spark: SparkSession, base: str, before: str) -> list[str]:
    """Remove the versions that a newer one replaced before ``before``, never the current one.

    Folders that no version uses any more are deleted if this process wrote them. The others
    are returned, for the caller to delete once no reader has them open.
    """
    known = versions(spark, base)
    kept = [v for v, newer in zip(known, known[1:]) if newer["label"] >= before] + known[-1:]
    if len(kept) < len(known):
        point(spark, base, json.dumps(kept))
    used = {folder for v in kept for folder in v["folders"]}
    unused = sorted({f"{base.rstrip('/')}/{folder}" for v in known for folder in v["folders"] if folder not in used})
    for path in [p for p in unused if p in _written]:
        delete_folder(spark, path)
        _written.discard(path)
        unused.remove(path)
    return unused
