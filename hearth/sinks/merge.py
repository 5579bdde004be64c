"""Tables that change by keyed merges, one whole version at a time.

The folder of such a table holds data files that never change, below ``data/``, and
small lists of them, below ``versions/``. A merge writes the parts of the table that it
changes to a new data folder, then a new version that names it. Readers take the newest
finished version, so they see the table as it was before a merge or after it, never in
between; a merge that stops half-way changes nothing. Parts without updates keep their
files.

A version can cover several tables that must agree, such as a log and a summary of it.
One merge at a time may run on a folder. Files of older versions stay, for readers that
are still at work; :meth:`VersionedTables.unused` names them for a clean-up.

Where Delta Lake or Iceberg is available, ``MERGE INTO`` is the better tool; this keeps
the same guarantees on plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.layout import first_per_key, materialize

DEFAULT_BUCKETS = 64

PART = "_part"
ROWS = "rows"

# One row per table (its schema and how it is split) and one per data folder of a part.
VERSION_SCHEMA = "name string, split string, schema string, part string, folder string"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _matches(spark: SparkSession, pattern: str) -> list:
    fs, hpath = _fs_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(hpath) or []]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches ``pattern``, a path that may hold wildcards."""
    return bool(_matches(spark, pattern))


@dataclass(frozen=True)
class Split:
    """How a table is cut into parts: ``part`` gives a row's part, ``label`` describes the
    rule and must stay the same from merge to merge."""
    part: Column
    label: str


def by_hash(keys: Iterable[str], buckets: int = DEFAULT_BUCKETS) -> Split:
    """Parts of about equal size; all rows of a key are in one."""
    names = list(keys)
    return Split(F.pmod(F.xxhash64(*names), F.lit(buckets)).cast("string"),
                 f"{buckets} buckets by {', '.join(names)}")


def by_value(value: Column, label: str) -> Split:
    """A part for each ``value``: whole numbers or dates, which ``label`` describes."""
    return Split(F.coalesce(value.cast("string"), F.lit("none")), label)


@dataclass(frozen=True)
class Change:
    """Rows to write to one table: they replace the parts that they fall into or, with
    ``append``, are added to them."""
    rows: DataFrame
    split: Split
    append: bool = False


class VersionedTables:
    """The newest finished version of the tables in the folder ``path``, as of now."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        done = [int(p.getParent().getName())
                for p in _matches(spark, f"{path}/versions/*/_SUCCESS")]
        self._listed = [] if not done else spark.read.schema(VERSION_SCHEMA).json(
            self._version_path(max(done))).collect()  # a row per part, not per data row

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}"

    def __contains__(self, name: str) -> bool:
        return any(row.name == name for row in self._listed)

    def read(self, name: str = ROWS, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or only those of some ``parts``."""
        head = next((row for row in self._listed if row.name == name and row.schema), None)
        if head is None:
            raise ValueError(f"{self.path} holds no finished table {name!r}")
        schema = T.StructType.fromJson(json.loads(head.schema))
        wanted = None if parts is None else set(parts)
        folders = [f"{self.path}/data/{row.folder}/{PART}={row.part}" for row in self._listed
                   if row.name == name and row.folder and (wanted is None or row.part in wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def touched(self, name: str, updates: DataFrame, split: Split) -> DataFrame:
        """The rows of a table in the parts that ``updates`` fall into."""
        self.check_split(name, split)
        found = updates.select(split.part.alias(PART)).distinct().collect()  # part names only
        return self.read(name, [row[PART] for row in found])

    def check_split(self, name: str, split: Split) -> None:
        """Refuse another split than the table was made with, which would put the rows of
        a key into two parts."""
        for row in self._listed:
            if row.name == name and row.schema and row.split != split.label:
                raise ValueError(f"{self.path} is split into {row.split}, not {split.label}")

    def commit(self, changes: dict[str, Change]) -> VersionedTables:
        """Write ``changes`` and, once all are written, a version that holds them."""
        listed = list(self._listed)
        for name, change in changes.items():
            self.check_split(name, change.split)
            folder = uuid.uuid4().hex
            # The hint gathers a part's rows in few files, but lets a part that is too
            # large for one task be divided.
            (change.rows.withColumn(PART, change.split.part).hint("rebalance", PART)
             .write.partitionBy(PART).parquet(f"{self.path}/data/{folder}"))
            parts = {p.getName().removeprefix(f"{PART}=")
                     for p in _matches(self.spark, f"{self.path}/data/{folder}/{PART}=*")}
            if name not in self:
                listed.append((name, change.split.label, change.rows.schema.json(), None, None))
            if not change.append:
                listed = [row for row in listed if row[0] != name or row[3] not in parts]
            listed += [(name, None, None, part, folder) for part in sorted(parts)]
        started = [int(p.getName()) for p in _matches(self.spark, f"{self.path}/versions/*")]
        self.spark.createDataFrame([tuple(row) for row in listed], VERSION_SCHEMA).coalesce(1) \
            .write.json(self._version_path(max(started, default=0) + 1))
        return VersionedTables(self.spark, self.path)

    def unused(self) -> list[str]:
        """Data folders of parts that the newest version doesn't hold: what merges have
        replaced, and what stopped merges left. Once no reader of an older version and no
        merge is at work, they can be deleted."""
        used = {(row.folder, f"{PART}={row.part}") for row in self._listed}
        return sorted(p.toString() for p in _matches(self.spark, f"{self.path}/data/*/{PART}=*")
                      if (p.getParent().getName(), p.getName()) not in used)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`merge_by_key` keeps at ``path``."""
    return VersionedTables(spark, path).read()


def merge_by_key(target: str, updates: DataFrame, keys: Iterable[str],
                 prefer: Iterable[Column] | None = None, split: Split | None = None,
                 stored: bool = False) -> DataFrame:
    """Upsert ``updates`` into the table at ``target``; per key the row first in
    ``prefer`` order (over old and new rows together) wins. Without ``prefer``, an update
    replaces the stored row of its key (updates must then hold one row per key).

    ``split`` (default: by a hash of the key) must put all rows of a key into one part.
    Updates are computed once and kept while the merge runs; those that are ``stored`` in
    files anyway are read twice instead. Merging the same rows again changes nothing.
    Returns the table."""
    key_cols = list(keys)
    split = split or by_hash(key_cols)
    tables = VersionedTables(updates.sparkSession, target)
    order = list(prefer) if prefer is not None else [F.col("_is_new").desc()]
    both = updates.withColumn("_is_new", F.lit(1))
    if ROWS in tables:
        if not stored:
            # Only the best update of a key can win, so no others are kept.
            updates = materialize(updates if prefer is None
                                  else first_per_key(updates, key_cols, order))
        old = tables.touched(ROWS, updates, split).select(*updates.columns)
        both = updates.withColumn("_is_new", F.lit(1)).unionByName(
            old.withColumn("_is_new", F.lit(0)))
    best = Window.partitionBy(*key_cols).orderBy(*order)
    merged = (both.withColumn("_rn", F.row_number().over(best))
              .where(F.col("_rn") == 1).drop("_rn", "_is_new"))
    return tables.commit({ROWS: Change(merged, split)}).read()
