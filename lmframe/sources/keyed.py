"""Parquet tables that keep one row per key, for indexes and restartable sinks.

``merge`` upserts rows: Spark unites them with the stored ones, reduces both to the
greatest row of each key and writes the result as ordinary Parquet to a new folder.
Then one row is added to ``<path>/versions``, which names that folder and the batch that
was applied.  That row is the commit: a merge that fails before it leaves the old state
as it was, and a batch that is delivered again after it changes nothing.

The folder before the current one stays for readers that began with it; older ones that
this process wrote are removed.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

VERSION_SCHEMA = "version bigint, folder string, source string, batch_id bigint"

# Folders made by this process, which it may delete again.
_CREATED: set[str] = set()


@dataclass(frozen=True)
class KeyedSpec:
    """Key columns, order columns and schema of a keyed table."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    schema_ddl: str
    extra: dict = field(default_factory=dict)

    def to_json(self) -> str:
        """The spec as JSON text."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "KeyedSpec":
        """A spec from its JSON text."""
        raw = json.loads(text)
        return cls(tuple(raw["keys"]), tuple(raw["order"]), raw["schema_ddl"], raw["extra"])


def latest_per_key(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...],
                   columns: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the other ``columns`` in turn.

    Nulls are smaller than any value, so different rows that tie on ``order`` give the same
    winner whatever order they arrive in.  A single aggregation with a partial (map-side)
    step: repeated and hot keys are reduced on every mapper before the shuffle.
    """
    maps = {f.name for f in df.schema.fields if isinstance(f.dataType, MapType)}  # these have no order
    parts = [F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c)
             for c in [*order, *[c for c in columns if c not in order]]]
    top = df.groupBy(*keys).agg(F.max(F.struct(*parts)).alias("_top"))
    return top.select(*[(F.map_from_entries(f"_top.{c}") if c in maps else F.col(f"_top.{c}")).alias(c)
                        for c in columns])


class KeyedTable:
    """A keyed Parquet table at ``path`` (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, spec: KeyedSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec

    @property
    def schema(self) -> StructType:
        """Schema of the stored rows."""
        return StructType.fromDDL(self.spec.schema_ddl)

    @property
    def columns(self) -> list[str]:
        """Column names of the stored rows."""
        return self.schema.fieldNames()

    @classmethod
    def create(cls, spark: SparkSession, path: str, spec: KeyedSpec) -> "KeyedTable":
        """Make an empty keyed table: its spec is saved now, rows on the first merge."""
        table = cls(spark, path, spec)
        spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1) \
            .write.mode("overwrite").text(f"{table.path}/spec")
        _CREATED.add(table.path)
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open a table written earlier; a missing table is an error."""
        path = path.rstrip("/")
        try:
            text = spark.read.text(f"{path}/spec").first()
        except AnalysisException as exc:
            raise FileNotFoundError(f"no keyed table at {path}") from exc
        if text is None:
            raise FileNotFoundError(f"no keyed table at {path}")
        return cls(spark, path, KeyedSpec.from_json(text[0]))

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str, spec: KeyedSpec) -> "KeyedTable":
        """Open the table at ``path``, or create it with ``spec``."""
        try:
            return cls.open(spark, path)
        except FileNotFoundError:
            return cls.create(spark, path, spec)

    def drop(self) -> None:
        """Remove the table's folder.

        Only a folder that this process created may be removed; any other
        location raises, so the library never deletes data it did not make.
        """
        if self.path not in _CREATED:
            raise PermissionError(f"{self.path} was not created by this process")
        self._delete(self.path)

    def _delete(self, folder: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(conf).delete(target, True)
        _CREATED.discard(folder)

    def _versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions")
        except AnalysisException:
            return self.spark.createDataFrame([], VERSION_SCHEMA)

    def _current(self) -> Row | None:
        return self._versions().orderBy(F.desc("version")).first()

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def read(self) -> DataFrame:
        """The current rows."""
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(current.folder))

    def is_applied(self, batch_id: int, source: str = "batch") -> bool:
        """True when batch ``batch_id`` of ``source`` (a feed or stream name) was applied before."""
        return not self._versions().where((F.col("source") == source) & (F.col("batch_id") == batch_id)).isEmpty()

    def merge(self, rows: DataFrame, batch_id: int | None = None, source: str = "batch") -> bool:
        """Upsert ``rows`` (table columns; several rows per key allowed).

        ``batch_id`` and ``source`` name the batch (a micro-batch id and the
        stream it came from); returns False when that batch was applied before
        and nothing was done.
        """
        if batch_id is not None and self.is_applied(batch_id, source):
            return False
        all_rows = self.read().unionByName(rows.select(*self.columns))
        self.replace(latest_per_key(all_rows, self.spec.keys, self.spec.order, self.columns), batch_id, source)
        return True

    def replace(self, rows: DataFrame, batch_id: int | None = None, source: str = "batch") -> None:
        """Make ``rows``, which hold each key once, the whole new state."""
        before, folder = self._current(), uuid.uuid4().hex
        rows.select(*self.columns).write.parquet(self._folder(folder))
        _CREATED.add(self._folder(folder))
        self._commit((before.version + 1 if before else 0, folder, source, batch_id))
        in_use = {self._folder(folder), before and self._folder(before.folder)}
        for old in [f for f in _CREATED if f.startswith(f"{self.path}/data/") and f not in in_use]:
            self._delete(old)

    def _commit(self, version: tuple) -> None:
        """Make a new state the current one, by a single file that appears whole or not at all."""
        self.spark.createDataFrame([version], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
