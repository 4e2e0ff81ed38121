"""Tables that readers can use while they are updated, with or without a key.

A table's rows lie in named parts, each a folder of Parquet files, and a small
numbered list says which folders are current.  An update writes new folders for
the parts it touches and then the next list; that one step makes it visible.  So
a stop at any moment leaves the old table, a reader that opened it keeps its
rows, and the cost of an update follows what it touches.

Replaced folders stay on disk until :meth:`PartTable.clean` removes them.  Never
remove folders by their age: a part that has not changed for years is still read
from the folder that first held it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "table_part"
SYMBOL_BUCKETS = 8
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_PARTS = 16  # parts that a task writes side by side; Spark sorts the rows of any further ones


def symbol_bucket(buckets: int = SYMBOL_BUCKETS) -> Column:
    return F.pmod(F.xxhash64("stock_symbol"), F.lit(buckets)).cast("string")


def bar_part(time: str = "timestamp", buckets: int = 1) -> Column:
    """The part of a bar: its date and, with more than one of them, the bucket of its
    symbol.  Buckets pay where a day holds many gigabytes and updates few symbols."""
    date = F.date_format(time, "yyyy-MM-dd")
    return date if buckets == 1 else F.concat_ws(".", date, symbol_bucket(buckets))


def month_part(date: str = "date") -> Column:
    """The part of a daily result: its month."""
    return F.date_format(date, "yyyy-MM")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns, compared in turn, are greatest.

    Nulls compare lowest.  The remaining columns follow ``order`` in the
    compared struct, so full ties resolve deterministically as well.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    won = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return won.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


@contextmanager
def side_by_side(spark: SparkSession, parts: int = OPEN_PARTS) -> Iterator[None]:
    """Let tasks write so many parts at once, for which they need not sort their rows."""
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, str(parts))
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


class PartTable:
    """Rows in parts that are replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self._made: set[str] = set()  # folders and lists written through this object

    def _at(self, *names: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """The stored versions of the table, oldest first.  Every update makes one."""
        folder, fs = self._at("lists")
        found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in found if n.isdigit())

    def _last_list(self) -> str | None:
        return max(self.versions(), default=None)

    def parts(self, version: str | None = None) -> dict[str, str]:
        """The folder of each part, now or in an earlier version."""
        last = version or self._last_list()
        if last is None:
            return {}
        path, fs = self._at("lists", last)
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, names: Iterable[str] | None = None, version: str | None = None) -> DataFrame:
        """The rows of all parts, or of those named; parts that do not exist hold none."""
        parts = self.parts(version)
        chosen = [parts[n] for n in sorted(parts if names is None else parts.keys() & set(names))]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{c}" for c in chosen])

    def unused(self, keep: int = 1) -> dict[str, int]:
        """Folders and files that none of the newest ``keep`` versions needs, with
        their bytes.  They can hold rows that an update is just writing."""
        needed = {folder for v in self.versions()[-keep:] for folder in self.parts(v).values()}
        found = {}
        root, fs = self._at("rows")
        for folder in fs.listStatus(root) if fs.exists(root) else []:
            name = f"rows/{folder.getPath().getName()}"
            inside = {f"{name}/{s.getPath().getName()}" for s in fs.listStatus(folder.getPath())}
            for path in inside - needed if inside & needed else [name]:
                found[path] = fs.getContentSummary(self._at(path)[0]).getLength()
        return found

    def clean(self, keep: int = 1) -> dict[str, int]:
        """Remove what none of the newest ``keep`` versions needs, and older versions.

        Only folders that this object wrote are removed; :meth:`unused` lists what
        other runs left.  Kept versions stay readable throughout, so a stop at any
        moment does no harm and a second run removes the rest.  Returns the removed
        paths with their bytes.
        """
        old = [f"lists/{v}" for v in self.versions()[:-keep]]
        ours = {p: size for p, size in self.unused(keep).items() if "/".join(p.split("/")[:2]) in self._made}
        for name in [*(v for v in old if v in self._made), *ours]:
            path, fs = self._at(name)
            fs.delete(path, True)
        return ours

    def replace(self, rows: DataFrame, part: Column, touched: Iterable[str] = (), arranged: bool = False) -> list[str]:
        """Put ``rows`` in place of the parts they belong to, and of ``touched``.

        ``arranged=True`` declares that rows of one part lie together already, as those
        read from a table with the same parts do; then they are neither shuffled nor sorted.
        Returns the names of the parts written.
        """
        marked = rows.select(*self.schema.fieldNames(), part.cast("string").alias(PART))
        if arranged:
            with side_by_side(marked.sparkSession):
                return self._write(marked, touched)
        return self._write(marked.repartitionByRange(PART, *self.schema.fieldNames()[:2]), touched)

    def _write(self, marked: DataFrame, touched: Iterable[str] = ()) -> list[str]:
        version = f"rows/{uuid.uuid4().hex}"
        marked.write.partitionBy(PART).parquet(f"{self.path}/{version}")
        folder, fs = self._at(version)
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        written = {n.partition("=")[2]: f"{version}/{n}" for n in names}
        parts = {n: f for n, f in self.parts().items() if n not in set(touched)}
        self._switch(parts | written)
        self._made.add(version)
        return list(written)

    def files(self) -> dict[str, list[int]]:
        """The sizes in bytes of each current part's data files."""
        found = {}
        for name, folder in self.parts().items():
            path, fs = self._at(folder)
            found[name] = [s.getLen() for s in fs.listStatus(path) if not s.getPath().getName().startswith(("_", "."))]
        return found

    def _switch(self, parts: dict[str, str]) -> None:
        number = f"{int(self._last_list() or 0) + 1:012d}"
        draft, fs = self._at("lists", f".{number}-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(parts), "utf-8"))
        out.close()
        target, _ = self._at("lists", number)
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another writer updated {self.path} at the same time")
        self._made.add(f"lists/{number}")


class KeyedTable(PartTable):
    """A table whose rows are unique by ``keys``.

    ``part`` gives a row's part and must depend on the keys alone; without it
    there is one part.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str], part: Column | None = None):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.order = list(order)
        self.part = F.lit("all") if part is None else part

    def ensure(self) -> KeyedTable:
        """Create the table, empty, if it does not exist; leave an existing one untouched."""
        if self._last_list() is None:
            self._switch({})
        return self

    def lookup(self, probes: DataFrame) -> DataFrame:
        """Probes joined with the current items by exact key (see :func:`lookup`)."""
        return lookup(probes, self.read(), self.keys)

    def upsert(self, updates: DataFrame, unique: bool = False) -> list[str]:
        """Apply updates: per key, the greatest ``order`` of stored and new rows wins.

        Applying the same updates twice, or in any order, gives the same table.
        ``unique=True`` declares the updates to hold one row per key already.
        Returns the names of the parts that were touched.
        """
        new = updates.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.parts():
            touched = [r[0] for r in new.select(self.part.cast("string")).distinct().collect()]
            new, unique = self.read(touched).unionByName(new), False
        return self.replace(new if unique else latest_per_key(new, self.keys, self.order), self.part)

    def compact(self, target_bytes: int = 128 << 20) -> dict[str, tuple[int, int]]:
        """Join the small files of each part into files of about ``target_bytes``.

        A part that fits the target gets one file.  Parts that already have as
        few files as their size needs stay untouched, so a second run changes
        nothing.  Returns the number of data files before and after of each
        rewritten part.
        """
        before = self.files()
        wanted = {n: max(1, -(-sum(sizes) // target_bytes)) for n, sizes in before.items()}
        crowded = [n for n, sizes in before.items() if len(sizes) > wanted[n]]
        if not crowded:
            return {}
        goal = self.spark.createDataFrame([(n, wanted[n]) for n in crowded], f"{PART} string, files long")
        rows = self.read(crowded).withColumn(PART, self.part.cast("string")).join(F.broadcast(goal), PART)
        cut = F.pmod(F.xxhash64(*self.keys), F.col("files"))
        self._write(rows.withColumn("_cut", cut).repartition(PART, "_cut").drop("files", "_cut"))
        after = self.files()
        return {n: (len(before[n]), len(after[n])) for n in crowded}

    def put(self, rows: DataFrame) -> list[str]:
        """Store rows in place of those with the same keys; all others stay."""
        new = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        touched = [r[0] for r in new.select(self.part.cast("string")).distinct().collect()]
        both = self.read(touched).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        return self.replace(latest_per_key(both, self.keys, ["_new"]), self.part)


def lookup(probes: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each probe with the item stored under its exact key, and ``found``.

    A miss is not an error: the item's columns are null and ``found`` false.
    The table is unique by ``keys``, so every probe yields exactly one row.
    """
    item = [c for c in table.columns if c not in keys]
    marked = table.withColumn("_found", F.lit(True))
    return (probes.join(marked, list(keys), "left")
            .withColumn("found", F.coalesce("_found", F.lit(False))).drop("_found")
            .select(*probes.columns, *item, "found"))
