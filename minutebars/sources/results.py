"""Bar files in, published results out: CSV scans and sinks, JSON records.

A published result is one headed CSV file under a fixed name.  Results are
first written to a staging folder: many tasks write sorted parts, which are then
joined into one file.  Only when all results are staged are they moved into place,
so a failure while computing leaves the previously published files untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.schemas import MINUTE_BARS, RESULTS

CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    # Keep symbol text exactly: the writer trims white space by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Quotes inside values are doubled, as spreadsheets expect.
    "escape": '"',
}
# Nulls are written as nothing and empty text as "".  Reading tells them apart only if
# the text that stands for null is another one.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
}


def read_bar_files(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                   fetched_at: str | None = None) -> DataFrame:
    """Read bar files with the declared bar schema and union them by column name.

    CSV files must carry a header whose names match the schema
    (``enforceSchema=false``), so a file with reordered columns fails instead
    of mixing prices silently.

    Files without a ``fetched_at`` column need its value: a time for all rows, or
    ``"file"`` for each file's modification time.
    """
    frames = []
    schema = MINUTE_BARS if fetched_at is None else T.StructType([f for f in MINUTE_BARS if f.name != "fetched_at"])
    moment = F.col("_metadata.file_modification_time") if fetched_at == "file" else F.lit(fetched_at).cast("timestamp")
    for path in paths:
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
        if fmt == "csv":
            reader = reader.options(**READ_OPTIONS).option("enforceSchema", "false").option("mode", "FAILFAST")
            frames.append(reader.csv(path))
        else:
            frames.append(reader.format(fmt).load(path))
        if fetched_at is not None:
            frames[-1] = frames[-1].select(*schema.fieldNames(), moment.alias("fetched_at"))
    return reduce(DataFrame.unionByName, frames)


def write_csv(df: DataFrame, path: str) -> None:
    """A new folder of headed CSV files, one per task."""
    df.write.options(**CSV_OPTIONS).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _data_files(spark: SparkSession, folder: str) -> list:
    hpath, fs = _fs(spark, folder)
    return [st.getPath() for st in fs.listStatus(hpath)
            if st.isFile() and not st.getPath().getName().startswith(("_", "."))]


def write_single_csv(df: DataFrame, keys: Sequence[str], folder: str):
    """``df`` as one headed CSV file sorted by ``keys``, below the new ``folder``.

    Tasks write sorted parts without a header.  On a file system that all executors
    mount they also copy them side by side into one file; elsewhere the storage joins
    them itself (HDFS does, without copying).  No process handles the whole result.
    """
    # Defined here, it travels to the executors, which need no copy of this package.
    def copy_into_place(rows) -> None:
        """Copy files (``source``) into ``target``, each to its own ``offset``.

        Several tasks may fill one target at once, and a repeated task writes the same
        bytes again.
        """
        import os

        for row in rows:
            out = os.open(row["target"], os.O_CREAT | os.O_WRONLY, 0o644)
            try:
                with open(row["source"], "rb") as part:
                    at = row["offset"]
                    while data := part.read(16 << 20):
                        while data:
                            done = os.pwrite(out, data, at)
                            at, data = at + done, data[done:]
            finally:
                os.close(out)

    spark = df.sparkSession
    write_csv(df.limit(0).coalesce(1), f"{folder}/header")
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.write.options(**CSV_OPTIONS | {"header": "false"}).csv(f"{folder}/parts")
    target, fs = _fs(spark, f"{folder}/joined.csv")
    parts = [*_data_files(spark, f"{folder}/header"), *sorted(_data_files(spark, f"{folder}/parts"), key=lambda p: p.getName())]
    if fs.getUri().getScheme() == "file":
        rows, at = [], 0
        for part in parts:
            rows.append((part.toUri().getPath(), target.toUri().getPath(), at))
            at += fs.getFileStatus(part).getLen()
        copies = spark.createDataFrame(rows, "source string, target string, offset long")
        copies.repartition(min(len(rows), spark.sparkContext.defaultParallelism)).foreachPartition(copy_into_place)
        if fs.getFileStatus(target).getLen() != at:
            raise RuntimeError(f"{target.toString()} is not as long as its parts")
    else:
        fs.rename(parts[0], target)
        jvm_parts = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
        for i, part in enumerate(parts[1:]):
            jvm_parts[i] = part
        fs.concat(target, jvm_parts)
    return target


def publish_csv(spark: SparkSession, results: dict[str, DataFrame], output_dir: str,
                staging_dir: str, split: Sequence[str] = ()) -> dict[str, str]:
    """Publish each result as ``<output_dir>/<name>.csv``, sorted by its keys.

    All results are staged before any published file is replaced.  Results named in
    ``split`` become a folder of sorted files, for storage that can't join files (an
    object store) and for readers that want many tasks.  What a result replaces is
    kept below ``<output_dir>/.replaced``.
    """
    staged, run = {}, uuid.uuid4().hex
    for name, df in results.items():
        _, keys = RESULTS[name]
        folder = f"{staging_dir.rstrip('/')}/{run}/{name}"
        if name in split:
            write_csv(df.repartitionByRange(*keys).sortWithinPartitions(*keys), folder)
            staged[name] = _fs(spark, folder)[0]
        else:
            staged[name] = write_single_csv(df, keys, folder)
    published = {}
    out, fs = _fs(spark, output_dir)
    fs.mkdirs(out)
    for name, src in staged.items():
        target, _ = _fs(spark, f"{output_dir.rstrip('/')}/{name}.csv")
        if fs.exists(target):
            old, _ = _fs(spark, f"{output_dir.rstrip('/')}/.replaced/{run}/{name}.csv")
            fs.mkdirs(old.getParent())
            if not fs.rename(target, old):
                raise RuntimeError(f"could not put the old {name} aside")
        if not fs.rename(src, target):
            raise RuntimeError(f"could not publish {name}")
        published[name] = target.toString()
    return published


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Load one published result by name with its declared schema."""
    schema, _ = RESULTS[name]
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{output_dir.rstrip('/')}/{name}.csv")


def read_positions(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A result published as one file, with each record's ``position`` in it.

    Values may hold line breaks, so one task reads the file from start to end.
    """
    schema, _ = RESULTS[name]
    rows = spark.read.schema(schema).options(**READ_OPTIONS, multiLine="true", lineSep="\n").csv(f"{output_dir.rstrip('/')}/{name}.csv")
    return rows.withColumn("position", F.monotonically_increasing_id() + 1)


def json_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name; nulls written as null."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("record"))


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write a result's records as JSON lines (one file per task)."""
    json_records(df).write.text(path)
