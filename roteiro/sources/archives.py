"""Downloaded ZIP archives: expanded into members and parsed into feed records on executors.

An archive table has one row per downloaded archive (path, modification time, size and the
archive bytes, as ``binaryFile`` gives them). Each archive is opened in its own task with
Python's ``zipfile``; each feed member is decoded as cp1252 and split into records with
Python's ``csv`` module, streaming record batches out of the task. Spark spreads archives
and members over executors; nothing is gathered on the driver.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions.text import NULL_TOKENS

# The task functions below travel to executors by value, so executors need only PySpark and
# pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "caminho string, membro string, conteudo binary, tamanho bigint, motivo string"
RECORD_SCHEMA = "caminho string, membro string, linha bigint, campos array<string>"
BATCH_ROWS = 10_000


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archives landed as files (``*.zip`` below ``path``), in the archive table layout."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("caminho"), F.col("modificationTime").alias("modificado_em"),
                        F.col("length").alias("tamanho"), F.col("content").alias("conteudo"))


def unsafe_member_name(name: str) -> bool:
    """True for member names that would leave the target folder (absolute or with '..')."""
    parts = name.replace("\\", "/").split("/")
    return name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":") or ".." in parts


def _members(path: str, content: bytes) -> Iterator[tuple]:
    """The members of one archive, each unpacked only when it is asked for."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        broken = archive.testzip()
    except Exception as err:  # an unreadable archive gives a rejection record, not rows
        yield path, None, None, None, f"{type(err).__name__}: {err}"
        return
    if broken:
        yield path, None, None, None, f"BadZipFile: bad checksum of {broken}"
        return
    members = [info for info in archive.infolist() if not info.is_dir()]
    if not members:
        yield path, None, None, None, None
    for info in members:
        if unsafe_member_name(info.filename):
            yield path, info.filename, None, None, "member name leaves the target folder"
        else:
            data = archive.read(info)
            yield path, info.filename, data, len(data), None


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["caminho"], batch["conteudo"]):
            for member in _members(path, content):
                yield pd.DataFrame([member], columns=["caminho", "membro", "conteudo", "tamanho", "motivo"])


def expand_all(archives: DataFrame) -> DataFrame:
    """Every member of every archive, plus rejection records (``motivo`` set).

    An archive that cannot be opened, or whose members fail their checksum, gives one
    record with a null member and the reason, and no members. A member whose name is
    absolute or has a '..' segment gives a record with the reason and no content.
    Directory entries are left out; an archive without files gives one record that has
    neither a member nor a reason.
    """
    return archives.select("caminho", "conteudo").mapInPandas(_expand, MEMBER_SCHEMA)


def accepted_members(archives: DataFrame) -> DataFrame:
    """The accepted members: archive path, member name, bytes and their length."""
    return expand_all(archives).where("membro IS NOT NULL AND motivo IS NULL").drop("motivo")


def rejections(archives: DataFrame) -> DataFrame:
    """Unreadable archives (null member) and rejected member names, with the reason."""
    return expand_all(archives).where(F.col("motivo").isNotNull()).select("caminho", "membro", "motivo")


def decode_cp1252(data: bytes) -> str:
    """cp1252 text; the five bytes cp1252 leaves undefined map to the same code point."""
    try:
        return data.decode("cp1252")
    except UnicodeDecodeError:
        return "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in data)


def _field(value: str):
    return None if value == "" or value in _NULLS else value


_NULLS = frozenset(NULL_TOKENS)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(1 << 30)
    for batch in batches:
        for path, member, content in zip(batch["caminho"], batch["membro"], batch["conteudo"]):
            reader = csv.reader(io.StringIO(decode_cp1252(content), newline=""), delimiter=";", quotechar='"',
                                doublequote=True, strict=False)
            rows = []
            for position, record in enumerate(filter(None, reader), start=1):  # blank lines are no records
                rows.append((path, member, position, [_field(v) for v in record]))
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=["caminho", "membro", "linha", "campos"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["caminho", "membro", "linha", "campos"])


def member_records(members: DataFrame) -> DataFrame:
    """Every record of every member, header included (``linha`` 1), as its list of fields.

    Members are cp1252 text, ';' separated, '"' quoted with doubled inner quotes; quoted
    fields may hold ';' and line breaks, kept as written. Empty fields and the missing-value
    tokens are null.
    """
    return members.select("caminho", "membro", "conteudo").mapInPandas(_parse, RECORD_SCHEMA)


def feed_members(archives: DataFrame, names=tuple(S.REQUIRED_FILES)) -> DataFrame:
    return accepted_members(archives).where(F.col("membro").isin(list(names)))


def width_ok(member: F.Column, width: F.Column) -> F.Column:
    """True when a record's field count fits its member (trips: at least 18)."""
    expected = F.create_map(*[x for n, w in S.MEMBER_WIDTHS.items() for x in (F.lit(n), F.lit(w))])[member]
    return F.when(member == S.FEED_FILES["viagem"], width >= expected).otherwise(width == expected)


def feed_records(archives: DataFrame, names: list[str] = S.REQUIRED_FILES) -> DataFrame:
    """Data records of the named feed members, by default all four, header excluded, with a width check."""
    records = member_records(feed_members(archives, names))
    return records.where(F.col("linha") > 1).withColumn("_ok", width_ok(F.col("membro"), F.size("campos")))


def named_by_position(records: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """Records of one member with the right width, fields named by position."""
    rows = records.where((F.col("membro") == member) & F.col("_ok"))
    return rows.select(*[F.col("campos")[i].alias(c) for i, c in enumerate(columns)], "caminho", "linha")


def trips_by_header(records_with_header: DataFrame) -> DataFrame:
    """Trips member records, keeping positions 0-4 and 7-17 named from the member's header."""
    trips = records_with_header.where(F.col("membro") == S.FEED_FILES["viagem"])
    header = trips.where(F.col("linha") == 1).select(
        "caminho", F.transform(F.col("campos"), lambda h: F.coalesce(h, F.lit(""))).alias("_h"))
    mapping = F.create_map(*[x for k, v in S.TRIP_HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    data = trips.where((F.col("linha") > 1) & (F.size("campos") >= S.MEMBER_WIDTHS[S.FEED_FILES["viagem"]]))
    joined = data.join(header, "caminho")
    names = F.array(*[F.coalesce(mapping[F.get(F.col("_h"), i)], F.lit(f"_pos{i}")) for i in S.TRIP_MEMBER_POSITIONS])
    values = F.array(*[F.col("campos")[i] for i in S.TRIP_MEMBER_POSITIONS])
    named = joined.select("caminho", "linha", F.map_from_arrays(names, values).alias("_m"))
    return named.select(*[F.col("_m")[c].alias(c) for c in S.TRIP_HEADER_NAMES.values()], "caminho", "linha")
