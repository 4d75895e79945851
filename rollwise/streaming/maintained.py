"""Stored query results kept equal to their definition as source rows arrive.

A ``MaintainedTable`` pairs a *definition* (a DataFrame -> DataFrame function over the
source rows) with a *key*: source rows that share a key value only ever affect result
rows with that key value. Player-level reports are keyed by player, the cleaned sales
by parcel, running vaccination totals by location. That property lets a refresh
recompute only the keys a batch touches and replace exactly their stored rows, however
late the rows arrive.

What a key's earlier rows still matter for is its *state*. A ``KeyState`` says how rows are
reduced to it, how old state and new rows combine, and how the result follows from it; a
player's daily totals, for example, take the place of all wagers. Without one, the state is all
source rows. A refresh reads its batch and the state of the buckets it touches, never the
batches before.

Storage layout under ``root`` (a folder on the cluster's shared storage):

* ``state/bucket=<b>/version=<v>/`` and ``data/bucket=<b>/version=<v>/`` hold the state and the
  result rows of bucket ``b``, by a hash of the key. Each attempt to refresh has a version of its own and
  writes the buckets it touches only.
* ``batches/<v>/`` holds the rows of a refresh as they were delivered. They are read only
  when a batch is delivered again, to work out the buckets of both deliveries anew without the first.
  A table whose source keeps its own files can do without (``keep_batches=False``).
* ``files/<v>/`` lists the source files that a refresh took in, for tables that follow files.
* ``manifest/refresh=<n>/`` is a one-file table of all that is valid after refresh ``n``. Writing it is
  the commit point: readers use the newest one, so each refresh is published at once, and a failed
  refresh leaves the previous one in place. Nothing that no manifest names is ever read.

A catalog view named after the table is repointed after each commit, so every session that
shares the catalog reads the latest refresh by that name.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rollwise.operators.tables import null_safe_join
from rollwise.sources.staging import define_view

Definition = Callable[[DataFrame], DataFrame]

_REFRESH_IN_PATH = re.compile(r"/refresh=(\d+)/")
_MANIFEST = "bucket int, batch string, version string, about string"


@dataclass(frozen=True)
class KeyState:
    """What is kept of a key's rows. For any rows a and b, ``combine(reduce(a) + reduce(b))`` must equal ``reduce(a + b)``.

    Without ``combine``, new rows are only added to those kept.
    """

    reduce: Definition
    combine: Definition | None
    result: Definition


@dataclass(frozen=True)
class Manifest:
    """A committed refresh.

    ``versions`` has the version of each bucket, ``batches`` that of each batch taken in, and
    ``source_rows`` the number of rows in them.
    """

    refresh: int = 0
    versions: dict[int, str] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)
    watermark: str | None = None
    source_rows: int = 0
    columns: str | None = None


class MaintainedTable:
    """A stored, keyed query result with full, keyed and streaming refresh.

    Creating the object reads and writes nothing: the first refresh does the load. With
    ``recompute_all`` a refresh recomputes every key from the stored state, for definitions
    that also read other tables, whose rows may have changed for any key. More ``buckets`` let a
    small batch read and rewrite less of a large table; a table keeps the number it began with.
    """

    def __init__(self, spark: SparkSession, name: str, definition: Definition | KeyState,
                 key: Mapping[str, Column] | list[str], root: str, buckets: int = 16,
                 recompute_all: bool = False, keep_batches: bool = True):
        self.spark = spark
        self.name = name
        self.state = (definition if isinstance(definition, KeyState)
                      else KeyState(lambda rows: rows, None, definition))
        self.key = dict(key) if isinstance(key, Mapping) else {k: F.col(k) for k in key}
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.recompute_all = recompute_all
        self.keep_batches = keep_batches
        self._known: Manifest | None = None

    # -- keys and buckets --------------------------------------------------------------
    def _bucket_of(self, cols: list[Column]) -> Column:
        return F.pmod(F.xxhash64(*cols), F.lit(self.buckets)).cast("int")

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        """The distinct key values of source or state rows, under the names of the key, with their bucket."""
        keys = rows.select(*[c.alias(k) for k, c in self.key.items()]).distinct()
        return keys.withColumn("bucket", self._bucket_of([F.col(k) for k in self.key]))

    def _of_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """State rows that have one of these keys (``left_semi``), or that don't (``left_anti``)."""
        named = rows.withColumns({f"_k_{k}": c for k, c in self.key.items()})
        wanted = keys.select(*[F.col(k).alias(f"_k_{k}") for k in self.key])
        return null_safe_join(named, wanted, [f"_k_{k}" for k in self.key], how).drop(*[f"_k_{k}" for k in self.key])

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rows grouped by bucket before a partitioned write, so a write makes few files.

        Without this every task writes one file per bucket it holds. Each bucket is
        spread over ``shuffle partitions / buckets`` tasks by a hash of the whole row
        (deterministic, so a retried task writes the same rows).
        """
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = max(1, parts // self.buckets)
        if spread == 1:
            return rows.repartition(max(parts, 1), "bucket")
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(spread))
        return rows.repartition(parts, F.col("bucket"), salt)

    # -- manifest ----------------------------------------------------------------------
    def manifest(self) -> Manifest:
        """The latest committed refresh, as this object last knew it."""
        if self._known is None:
            self._known = self._read_manifest()
        return self._known

    def _read_manifest(self) -> Manifest:
        place = f"{self.root}/manifest"
        try:
            files = self.spark.read.schema(_MANIFEST).parquet(place).inputFiles()
        except AnalysisException:
            return Manifest()
        latest = max((int(found[1]) for found in map(_REFRESH_IN_PATH.search, files) if found), default=0)
        if not latest:
            return Manifest()
        rows = self.spark.read.schema(_MANIFEST).parquet(f"{place}/refresh={latest}").collect()
        about = json.loads(next(row.about for row in rows if row.about))
        return Manifest(latest, {row.bucket: row.version for row in rows if row.bucket is not None},
                        {row.batch: row.version for row in rows if row.batch is not None}, **about)

    def watermark(self) -> str | None:
        """The source position recorded by the latest refresh (for loaded-time refreshes)."""
        return self.manifest().watermark

    def _commit(self, new: Manifest) -> DataFrame:
        about = {name: getattr(new, name) for name in ("watermark", "source_rows", "columns")}
        rows = [(None, None, None, json.dumps(about)), *((bucket, None, version, None) for bucket, version in new.versions.items()),
                *((None, batch, version, None) for batch, version in new.batches.items())]
        (self.spark.createDataFrame(rows, _MANIFEST).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/manifest/refresh={new.refresh}"))
        self._known = new
        return self.publish()

    # -- stored rows -------------------------------------------------------------------
    def _write(self, rows: DataFrame, kind: str, version: str) -> None:
        (self._clustered(rows.withColumn("version", F.lit(version)))
         .write.mode("append").partitionBy("bucket", "version").parquet(f"{self.root}/{kind}"))

    def _stored(self, kind: str, versions: Mapping[int, str], schema: T.StructType) -> DataFrame:
        """Rows of these versions of buckets, with their bucket. Buckets without rows have no folder and are left out."""
        whole = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType()), T.StructField("version", T.StringType())])
        if not versions:
            return self.spark.createDataFrame([], whole).drop("version")
        folders = ",".join(f"bucket={b}/version={v}" for b, v in sorted(versions.items()))
        try:
            return (self.spark.read.schema(whole).option("basePath", f"{self.root}/{kind}")
                    .parquet(f"{self.root}/{kind}/{{{folders}}}").drop("version"))
        except AnalysisException:
            return self.spark.createDataFrame([], whole).drop("version")

    def _columns(self) -> T.StructType:
        if self.manifest().columns is None:
            raise ValueError(f"{self.name} has had no refresh yet")
        return T.StructType.fromJson(json.loads(self.manifest().columns))

    def read(self) -> DataFrame:
        """The rows of the latest committed refresh, also one that another session ran."""
        self._known = self._read_manifest()
        return self._stored("data", self._known.versions, self._columns()).drop("bucket")

    def publish(self) -> DataFrame:
        """Point the catalog view at the stored files of the latest refresh."""
        columns = self._columns()
        files = self._stored("data", self.manifest().versions, columns).inputFiles()
        if files:
            folders = ",".join(sorted({re.search(r"bucket=\d+/version=[^/]+", file)[0] for file in files}))
            names = ", ".join(f"`{c.name}`" for c in columns)
            define_view(self.spark, self.name, f"SELECT {names} FROM parquet.`{self.root}/data/{{{folders}}}`")
        else:
            nulls = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
            define_view(self.spark, self.name, f"SELECT {nulls} WHERE false")
        return self.table()

    def table(self) -> DataFrame:
        """The published view: the table as of the latest committed refresh."""
        return self.spark.table(self.name)

    # -- refreshing --------------------------------------------------------------------
    def _delivered(self, versions: list[str], schema: T.StructType) -> DataFrame:
        """The rows of these refreshes as they were delivered."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/batches/{{{','.join(versions)}}}")

    def files_taken(self) -> DataFrame | None:
        """The source files that all batches so far came from, if the table follows files."""
        versions = ",".join(self.manifest().batches.values())
        return self.spark.read.parquet(f"{self.root}/files/{{{versions}}}") if versions else None

    def refresh(self, rows: DataFrame, batch_id: str, watermark: str | None = None, files: DataFrame | None = None,
                start_over: bool = False) -> DataFrame:
        """Take in a batch of source rows and bring the stored result up to date.

        A batch that was delivered before is replaced: its earlier rows no longer count. The
        keys that the batch touches, now or then, are worked out anew and replace their stored rows;
        every other key's rows stay as they are. ``files`` are recorded as taken in. With ``start_over``,
        the batch is the whole source and nothing stored before counts.
        """
        batch_id, old = str(batch_id), self.manifest()
        if start_over:
            old = Manifest(old.refresh)
        version, first = f"{old.refresh + 1}-{uuid.uuid4().hex[:8]}", not old.versions
        replaced, schema = old.batches.get(batch_id), rows.schema
        if self.keep_batches:
            rows.write.parquet(f"{self.root}/batches/{version}")
            rows = self._delivered([version], schema)
        elif replaced:
            raise ValueError(f"{self.name} keeps no batches, so batch {batch_id} can't be taken back")
        if files is not None:
            files.write.parquet(f"{self.root}/files/{version}")

        added = self.state.reduce(rows)
        keys = self._keys_of(self.state.reduce(self._delivered([version, replaced], schema)) if replaced else added)
        touched = (range(self.buckets) if first or self.recompute_all
                   else [row.bucket for row in keys.select("bucket").distinct().collect()])
        stored = {bucket: old.versions[bucket] for bucket in touched if bucket in old.versions}
        before = self._stored("state", stored, added.schema).drop("bucket")
        if first:
            state = added
        elif replaced:
            valid = [other for batch, other in old.batches.items() if batch != batch_id]
            every = self.state.reduce(self._delivered([*valid, version], schema))
            state = every.where(self._bucket_of(list(self.key.values())).isin(*touched))
        elif self.state.combine is None:
            state = before.unionByName(added)
        else:
            changed = self.state.combine(self._of_keys(before, keys, "left_semi").unionByName(added))
            state = self._of_keys(before, keys, "left_anti").unionByName(changed)
        self._write(state.withColumn("bucket", self._bucket_of(list(self.key.values()))), "state", version)

        now = self._stored("state", dict.fromkeys(touched, version), added.schema).drop("bucket")
        every_key = first or self.recompute_all
        if not every_key:
            # A result may read its rows several times, so those of the touched keys are picked from the state once.
            now = self._of_keys(now, keys, "left_semi").persist(StorageLevel.DISK_ONLY)
        try:
            result = self.state.result(now)
            columns = result.schema
            if not every_key:
                kept = self._stored("data", stored, columns).drop("bucket")
                result = null_safe_join(kept, keys.drop("bucket"), list(self.key), "left_anti").unionByName(result)
            self._write(result.withColumn("bucket", self._bucket_of([F.col(k) for k in self.key])), "data", version)
        finally:
            now.unpersist()
        gone = self._delivered([replaced], schema).count() if replaced else 0
        return self._commit(Manifest(old.refresh + 1, old.versions | dict.fromkeys(touched, version), old.batches | {batch_id: version},
                                     watermark, old.source_rows + rows.count() - gone, columns.json()))

    def refresh_full(self, source: DataFrame, batch_id: str = "full") -> DataFrame:
        """Load the whole source as one batch (the first refresh of a new table)."""
        return self.refresh(source, batch_id)

    def keep_fresh(self, stream: DataFrame, checkpoint: str, trigger: Mapping[str, object] | None = None,
                   query_name: str | None = None):
        """Refresh from a streaming source, one micro-batch at a time.

        The stream's checkpoint records which input has been committed, so a restarted
        query resumes after the last committed batch; a batch delivered again after a
        failure carries the same id and replaces its earlier delivery. ``trigger``
        defaults to an hourly processing-time trigger, matching a one-hour freshness
        target; pass ``{"availableNow": True}`` to consume what is there and stop.
        """
        trig = dict(trigger or {"processingTime": "1 hour"})
        writer = (stream.writeStream
                  .foreachBatch(lambda df, batch_id: self.refresh(df, f"s{batch_id}"))
                  .option("checkpointLocation", checkpoint)
                  .trigger(**trig))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()
