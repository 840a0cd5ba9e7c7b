"""The warehouse on Parquet: table layout, reads and writes.

Layout under one root folder, or under one folder per full load
(``loads/000001``, ``loads/000002``, ...)::

    raw_events/ingestion_date=D/...                   by batch, as all raw tables
    stg_events/ingestion_date=D/...                   by batch, sorted by event time
    batch_days/ingestion_date=D/...                   event days of each batch
    stg_item_properties/ingestion_date=D/...          what each batch set
    stg_category_tree/ingestion_date=D/...
    dim_item/ingestion_date=D/...
    dim_date/...                                      append-only
    fact_daily_events/date_key=E/...                  by event day
    fact_item_daily/date_key=E/...
    load_ledger/v000001/...                           daily load ranges
    snapshots/<keyed table>/D-.../                    its rows after batch D
    builds/<fact>/build=N/...                         rows of a fact that a batch changes, not yet settled

Partitions are replaced with Spark's dynamic partition overwrite, which
stages files and swaps them in at job commit. Keyed tables hold the rows
that each batch set, so a batch writes only its own; reads give the row of
the last batch per key. ``compact`` stores these rows as a snapshot, and
reads then merge only later batches with it. Writing a batch that a snapshot
covers puts the snapshot out of use, so that replays stay exact. The ledger
gets a new version folder per write.

A batch with late events touches many days, and so as many partitions of a
fact. A long run of batches writes the rows that each one changes as a build of
few files instead, and publishes it by a marker under ``builds/published``.
Readers take every row from its last published build, if it has one; ``settle``
moves the builds to the days' partitions.

A full load fills a folder of its own. Readers go on with the last
published one until ``publish`` switches them over, so a load that stops
midway changes nothing for them. Older loads are kept for recovery; pruning
them is an operator's retention task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from clickmart import schemas
from clickmart.operators.staging import last_set

VERSIONED = {"load_ledger": schemas.LOAD_LEDGER}
_SUCCESS, _PUBLISHED, _OUTDATED = "_SUCCESS", "_PUBLISHED", "_OUTDATED"
FACTS = ("fact_daily_events", "fact_item_daily")
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
# Event ids are hexadecimal text, which Spark's default codec stores at full length.
_CODEC = {"compression": "zstd"}
# A marker of success would say nothing about a table whose other partitions are older.
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, load: str | None = None):
        """The warehouse under ``root`` as last published, or its load ``load``."""
        self.spark = spark
        self.root = root.rstrip("/")
        if load is None:
            published = self._names(f"{self.root}/loads/*/{_PUBLISHED}", 2)
            load = published[-1] if published else ""
        self.load = load
        self.folder = f"{self.root}/loads/{load}" if load else self.root

    # ---- filesystem helpers (metadata only, no Spark jobs) -----------------

    def _jpath(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._jpath(path)
        return bool(fs.exists(p))

    def _names(self, pattern: str, up: int = 1) -> list[str]:
        """Sorted names of the folders ``up`` levels from the end of paths
        that match a pattern, fetched in a constant number of JVM calls."""
        jvm = self.spark._jvm
        fs, p = self._jpath(pattern)
        statuses = fs.globStatus(p)
        if statuses is None:
            return []
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        text = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString("\n")
        return sorted(t.rstrip("/").split("/")[-up] for t in text.split("\n") if t)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # ---- loads --------------------------------------------------------------

    def loads(self) -> list[Warehouse]:
        """Every load kept under the root, unpublished ones included, and the
        tables directly under it."""
        return [Warehouse(self.spark, self.root, load) for load in ["", *self._names(f"{self.root}/loads/*")]]

    def new_load(self) -> Warehouse:
        """An empty folder for a full load, invisible until published."""
        last = self._names(f"{self.root}/loads/*")
        fresh = Warehouse(self.spark, self.root, f"{int(last[-1]) + 1 if last else 1:06d}")
        fs, p = self._jpath(fresh.folder)
        fs.mkdirs(p)
        return fresh

    def publish(self) -> None:
        """Make this load what readers of the root get from now on."""
        self._mark(f"{self.folder}/{_PUBLISHED}")

    def _mark(self, path: str) -> None:
        fs, p = self._jpath(path)
        fs.create(p, True).close()

    # ---- schemas ------------------------------------------------------------

    @staticmethod
    def schema(name: str) -> StructType:
        return VERSIONED[name] if name in VERSIONED else schemas.TABLES[name][0]

    @staticmethod
    def partition_columns(name: str) -> tuple[str, ...]:
        return schemas.TABLES[name][2] if name in schemas.TABLES else ()

    @classmethod
    def stored_schema(cls, name: str) -> StructType:
        """The table's columns, and the batch where only the folders have it."""
        schema = cls.schema(name)
        missing = [c for c in cls.partition_columns(name) if c not in schema.names]
        return StructType([*schema.fields, *(StructField(c, DateType()) for c in missing)])

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    # ---- reads ----------------------------------------------------------------

    def partitions(self, name: str) -> list[str]:
        """Values of the table's partition column present on disk, as text."""
        (column,) = self.partition_columns(name)
        return [f[len(column) + 1 :] for f in self._names(f"{self.path(name)}/{column}=*")]

    def stored(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """The table's rows as stored. With ``partitions`` (values of its
        partition column), only those folders are listed and read."""
        schema = self.stored_schema(name)
        reader = self.spark.read.schema(schema)
        if partitions is not None:
            (column,) = self.partition_columns(name)
            folders = [f"{self.path(name)}/{column}={_text(p)}" for p in partitions]
            df = reader.option("basePath", self.path(name)).parquet(*folders) if folders else None
        else:
            df = reader.parquet(self.path(name)) if self._exists(self.path(name)) else None
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """The table's current rows in its declared schema; empty if never written."""
        if name in VERSIONED:
            versions = self._names(f"{self.path(name)}/v*/{_SUCCESS}", 2)
            return self.spark.read.schema(self.schema(name)).parquet(f"{self.path(name)}/{versions[-1]}") if versions else self.empty(name)
        if name in schemas.MERGED_TABLES:
            rows = self._last_set(name) if partitions is None else last_set(self.stored(name, partitions), list(schemas.TABLES[name][1]))
        else:
            rows = self.stored(name, partitions)
        if name in FACTS and (builds := self._builds()):
            built = self._last_built(name, builds)
            if partitions is not None:
                built = built.where(F.col("date_key").isin(list(partitions)))
            rows = rows.join(built, list(schemas.TABLES[name][1]), "left_anti").unionByName(built)
        return rows.select(*self.schema(name).names)

    # ---- builds: rows of the facts, not yet in their partitions -------------------

    def _marked(self, kind: str) -> set[int]:
        return {int(n) for n in self._names(self.path(f"builds/{kind}/*"))}

    def _builds(self) -> list[int]:
        """Published builds that are not settled."""
        published = self._marked("published")
        settled = max(self._marked("settled"), default=0) if published else 0
        return sorted(n for n in published if n > settled)

    def next_build(self) -> int:
        written = {int(n.removeprefix("build=")) for n in self._names(self.path(f"builds/{FACTS[0]}/build=*"))}
        return max(written | self._marked("published"), default=0) + 1

    def write_builds(self, facts: dict[str, DataFrame]) -> None:
        """Write rows of the facts by ``build``, unseen by readers until published."""

        def write(name: str, rows: DataFrame) -> None:
            writer = rows.hint("rebalance", "build").write.mode("append").options(**_CODEC, **_NO_MARKER)
            writer.partitionBy("build").parquet(self.path(f"builds/{name}"))

        with ThreadPoolExecutor(len(facts)) as pool:
            list(pool.map(write, facts, facts.values()))

    def read_builds(self, name: str, builds: list[int]) -> DataFrame:
        """A fact's rows in some builds, with their ``build``, published or not."""
        root, schema = self.path(f"builds/{name}"), StructType([*self.schema(name).fields, StructField("build", IntegerType())])
        return self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/build={b}" for b in builds])

    def publish_build(self, number: int) -> None:
        """Make a build count for readers, above all builds of smaller number."""
        self._mark(self.path(f"builds/published/{number}"))

    def _last_built(self, name: str, builds: list[int]) -> DataFrame:
        """The last row of each key in some builds."""
        names, keys = self.schema(name).names, schemas.TABLES[name][1]
        last = self.read_builds(name, builds).groupBy(*keys).agg(F.max(F.struct("build", *[c for c in names if c not in keys])).alias("r"))
        return last.select(*[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in names])

    def settle(self, made: Iterable[int] = ()) -> None:
        """Move the days of published builds to the facts' own partitions. Of
        the builds, only those that the caller has ``made`` itself are removed."""
        builds = self._builds()
        if not builds:
            return

        def move(name: str) -> None:
            days = {str(r["date_key"]) for r in self.read_builds(name, builds).select("date_key").distinct().collect()}  # bounded by the calendar
            stored, built = self.stored(name, [p for p in self.partitions(name) if p in days]), self._last_built(name, builds)
            self.replace_partitions(name, stored.join(built, list(schemas.TABLES[name][1]), "left_anti").unionByName(built))

        with ThreadPoolExecutor(len(FACTS)) as pool:
            list(pool.map(move, FACTS))
        self._mark(self.path(f"builds/settled/{builds[-1]}"))
        for name in FACTS:
            for number in made:
                fs, p = self._jpath(self.path(f"builds/{name}/build={number}"))
                fs.delete(p, True)

    # ---- snapshots of keyed tables ----------------------------------------------

    def _snapshots(self, name: str) -> list[str]:
        """Snapshots in use, the one of the latest batch last."""
        root = self.path(f"snapshots/{name}")
        return sorted(set(self._names(f"{root}/*/{_SUCCESS}", 2)) - set(self._names(f"{root}/*/{_OUTDATED}", 2)))

    def batches_to_merge(self, name: str) -> list[str]:
        """Batches of a keyed table that no snapshot covers."""
        snapshots = self._snapshots(name)
        return [p for p in self.partitions(name) if not snapshots or p == _NO_DATE or p > snapshots[-1][:10]]

    def _last_set(self, name: str) -> DataFrame:
        """Current rows of a keyed table, with the batch that set them."""
        snapshots = self._snapshots(name)
        rows = self.stored(name, self.batches_to_merge(name) if snapshots else None)
        if snapshots:
            rows = rows.union(self.spark.read.schema(rows.schema).parquet(self.path(f"snapshots/{name}/{snapshots[-1]}")))
        return last_set(rows, list(schemas.TABLES[name][1]))

    def compact(self, name: str) -> None:
        """Store a keyed table's current rows, so that reads merge less.

        No batch may be written meanwhile. The batches' own rows stay."""
        dated = [p for p in self.partitions(name) if p != _NO_DATE]
        if dated:
            self._last_set(name).write.options(**_CODEC).parquet(self.path(f"snapshots/{name}/{dated[-1]}-{uuid.uuid4().hex[:12]}"))

    def _outdate(self, name: str, since) -> None:
        """Stop using snapshots that cover batch ``since``; all without one."""
        for snapshot in self._snapshots(name):
            if since is None or snapshot[:10] >= _text(since):
                self._mark(self.path(f"snapshots/{name}/{snapshot}/{_OUTDATED}"))

    # ---- writes ---------------------------------------------------------------

    def replace_partitions(self, name: str, rows: DataFrame, emptied: Iterable = (), sort: tuple[str, ...] = (), since=None, dealt: bool = False) -> None:
        """Replace the partitions that ``rows`` covers; clear ``emptied`` ones.

        For keyed tables, ``since`` is the earliest batch written; snapshots
        of earlier ones stay in use.

        Rows are rebalanced on the partition column first, so each
        partition is written by a few right-sized tasks instead of every
        task writing a small file into every partition. Rows ``dealt`` so
        already are written as they are.
        """
        if name in schemas.MERGED_TABLES:
            self._outdate(name, since)
        cols = self.partition_columns(name)
        schema = self.stored_schema(name)
        out = rows.select(*schema.names)
        if not dealt:
            out = out.hint("rebalance", *cols)
        if sort:
            out = out.sortWithinPartitions(*cols, *sort)
        writer = out.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **_CODEC, **_NO_MARKER)
        writer.partitionBy(*cols).parquet(self.path(name))
        self.clear(name, emptied)

    def clear(self, name: str, partitions: Iterable) -> None:
        """Leave these partitions without rows."""
        cols = self.partition_columns(name)
        data_schema = StructType([f for f in self.stored_schema(name).fields if f.name not in cols])
        for part in partitions:
            location = f"{self.path(name)}/{cols[0]}={_text(part)}"
            if self._exists(location):
                self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(location)

    def write_version(self, name: str, rows: DataFrame) -> None:
        """Write the whole table as a new version; readers switch at commit."""
        versions = self._names(f"{self.path(name)}/v*/{_SUCCESS}", 2)
        nxt = int(versions[-1][1:]) + 1 if versions else 1
        rows.select(*self.schema(name).names).write.mode("errorifexists").parquet(f"{self.path(name)}/v{nxt:06d}")

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*self.stored_schema(name).names).write.mode("append").options(**_CODEC).partitionBy(*self.partition_columns(name)).parquet(self.path(name))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace a table whole."""
        cols = self.partition_columns(name)
        out = rows.select(*self.stored_schema(name).names)
        if cols:
            out = out.hint("rebalance", *cols)
        # The whole table goes, also in a session set to overwrite partitions only.
        out.write.mode("overwrite").options(partitionOverwriteMode="static", **_CODEC).partitionBy(*cols).parquet(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count()


def _text(value) -> str:
    return _NO_DATE if value is None else str(value)
