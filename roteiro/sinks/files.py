"""Writers: CSV export, period publishing, and table versions with an atomic pointer.

A versioned table is a folder of immutable versions plus a ``_CURRENT`` file naming the
latest one. A new version is written in full to its own folder first; only then is the
pointer replaced (write to a temporary name, then rename), so readers see the old or the
new version and never a mix, and a job never overwrites the data it is reading.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``, by name; none when it does not exist."""
    fs, p, _ = _fs(spark, path)
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller knows to have made itself."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the current version of a versioned table, or None before the first."""
    pointer = f"{base.rstrip('/')}/{POINTER}"
    if not path_exists(spark, pointer):
        return None
    return f"{base.rstrip('/')}/{read_text(spark, pointer).strip()}"


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The current version of a versioned table, or None when none was committed yet."""
    version = current_version(spark, base)
    return spark.read.parquet(version) if version else None


def commit_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base`` and make it current."""
    spark = df.sparkSession
    name = f"v-{uuid.uuid4().hex}"
    target = f"{base.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    point(spark, base, name)
    return target


def point(spark: SparkSession, base: str, text: str) -> None:
    """Replace the pointer of a versioned table at once."""
    name = uuid.uuid4().hex
    staged = f"{base.rstrip('/')}/.{POINTER}-{name}"
    write_text(spark, staged, text)
    _, src, jvm = _fs(spark, staged)
    dst = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{POINTER}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(src, dst, options)


def _parts(spark: SparkSession, base: str) -> dict[str, str]:
    pointer = f"{base.rstrip('/')}/{POINTER}"
    return json.loads(read_text(spark, pointer)) if path_exists(spark, pointer) else {}


def commit_parts(df: DataFrame, base: str, part: str, values: Iterable) -> None:
    """Replace the parts of a table whose column ``part`` has one of ``values`` by the rows of ``df``.

    The pointer names the folder of every part, so other parts keep their files, and readers
    see all changes at once or none. ``values`` must be few.
    """
    spark, name = df.sparkSession, f"v-{uuid.uuid4().hex}"
    target = f"{base.rstrip('/')}/{name}"
    df.write.partitionBy(part).parquet(target)
    written = {folder.rsplit("=", 1)[1]: f"{name}/{folder.rsplit('/', 1)[1]}" for folder in folders(spark, target) if "=" in folder}
    kept = {value: folder for value, folder in _parts(spark, base).items() if value not in set(map(str, values))}
    point(spark, base, json.dumps(kept | written))


def read_parts(spark: SparkSession, base: str, values: Iterable | None = None) -> DataFrame | None:
    """A table committed in parts, or those of its parts with ``values``; None when there are none."""
    wanted = None if values is None else set(map(str, values))
    found = [f"{base.rstrip('/')}/{folder}" for value, folder in _parts(spark, base).items() if wanted is None or value in wanted]
    return spark.read.parquet(*found) if found else None


def write_csv(df: DataFrame, path: str, single_file: bool = False, order: list | None = None,
              columns: list[str] | None = None) -> str:
    """Write UTF-8, comma-separated CSV with a header row; nulls as empty fields.

    Fields holding a comma, a quote or a line break are quoted, inner quotes doubled, and
    surrounding blanks kept. By default every task writes its own part file (sorted by
    ``order`` when given, through a range-partitioned sort). ``single_file`` writes one part
    file in ``order``, which puts all rows through one writer task; the part file is then
    renamed to ``path`` and its folder is the one returned. ``columns`` are the columns
    written (default all), so an ordering column can stay out of the file.
    """
    if single_file:
        out = df.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    else:
        out = df.orderBy(*order) if order else df
    if columns:
        out = out.select(*columns)
    folder = f"{path}.parts" if single_file else path
    (out.write.mode("errorifexists")
        .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(folder))
    if not single_file:
        return folder
    spark = df.sparkSession
    fs, p, jvm = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    if not fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"could not move the CSV part file to {path}")
    return path


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read UTF-8 comma-separated CSV with a header row, every column as text.

    Names come from the header; no type is inferred, so leading zeros and decimal commas
    survive. Quoted fields may hold line breaks.
    """
    reader = (spark.read.option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("encoding", "UTF-8").option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns)).option("enforceSchema", False)
    return reader.csv(path)


def publish_period(df: DataFrame, base: str, year: int, month: int) -> None:
    """Publish rows under the run year and month, replacing that period's partition only.

    Other periods stay untouched; publishing the same rows twice gives the same table.
    """
    out = df.withColumns({"ano": F.lit(year).cast("int"), "mes": F.lit(month).cast("int")})
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        .partitionBy("ano", "mes").parquet(base))
