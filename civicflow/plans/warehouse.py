"""Parquet tables in a warehouse folder, with the write modes the jobs use.

Tables refreshed by date (requests and both marts) are partitioned by the
month of their date and each file is sorted by the date itself. A daily read
prunes to one month folder and then skips row groups by their date range; a
month folder per partition keeps the folder count low over a long history
(about 180 for fifteen years) while one month of a mart stays small. A day is
replaced by rewriting its month: the kept rows and the new day are first
checkpointed to the shared folder, then written beside the month folder, which
they replace once the write commits."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.schemas import (
    DAILY_METRICS_SCHEMA,
    DAILY_TOTALS_SCHEMA,
    RAW_LANDING_SCHEMA,
    REQUESTS_SCHEMA,
)


UNDATED = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a partition value


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    date_col: str | None = None

    @property
    def month_col(self) -> str | None:
        return f"{self.date_col}_month" if self.date_col else None

    @property
    def stored_schema(self) -> T.StructType:
        if not self.date_col:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField(self.month_col, T.DateType())])


TABLES: dict[str, TableSpec] = {
    "raw_requests": TableSpec(RAW_LANDING_SCHEMA, "created_day"),
    "requests": TableSpec(REQUESTS_SCHEMA, "created_date"),
    "daily_metrics": TableSpec(DAILY_METRICS_SCHEMA, "metric_date"),
    "daily_totals": TableSpec(DAILY_TOTALS_SCHEMA, "target_date"),
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh temporary
    folder (as in tests); on a cluster the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="civicflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Warehouse:
    """A folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(TABLES)
        shared_root(spark)  # checkpoints need a checkpoint folder

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, f"{shared_root(spark)}/civicflow/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def register(self, name: str, spec: TableSpec) -> None:
        """Declares a table of this warehouse (for example a staging table)."""
        self.tables[name] = spec

    def spec(self, name: str, df: DataFrame | None = None) -> TableSpec:
        if name in self.tables:
            return self.tables[name]
        if df is None:
            raise KeyError(f"unknown table {name!r}")
        return TableSpec(df.schema)

    def _stored(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        df = df.select(*spec.schema.fieldNames())
        if not spec.date_col:
            return df
        df = df.withColumn(spec.month_col, F.trunc(spec.date_col, "month"))
        return df.hint("rebalance", spec.month_col).sortWithinPartitions(spec.month_col, spec.date_col)

    def staged(self, df: DataFrame, label: str) -> DataFrame:
        """The rows written to a new folder of the warehouse and read again:
        computed once, and of a size that Spark knows when it plans joins."""
        path = self.path(f"staging/{label}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def read(self, name: str, months: list[dt.date] | None = None) -> DataFrame:
        """Reads a table, columns in table order. ``months`` limits the read
        to those month folders: only they are listed and opened, instead of
        listing every file of the table and pruning afterwards."""
        spec = self.spec(name)
        if months is None or not spec.date_col:
            df = self.spark.read.schema(spec.stored_schema).parquet(self.path(name))
            return df.select(*spec.schema.fieldNames())
        firsts = sorted({m.replace(day=1) for m in months})
        paths = [f"{self.path(name)}/{spec.month_col}={m.isoformat()}" for m in firsts]
        paths = [p for p in paths if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(spec.stored_schema).option("basePath", self.path(name)).parquet(*paths)
        return df.where(F.col(spec.month_col).isin(firsts)).select(*spec.schema.fieldNames())

    def read_day(self, name: str, day: dt.date | str) -> DataFrame:
        """The rows of one date: month partition pruning, then row-group skipping."""
        spec = self.spec(name)
        day = _as_date(day)
        return self.read(name, [day]).where(F.col(spec.date_col) == F.lit(day))

    def create(self, name: str) -> None:
        """Creates an empty table if it is not there yet."""
        spec = self.spec(name)
        empty = self.spark.createDataFrame([], spec.stored_schema)
        writer = empty.write.mode("ignore")
        if spec.date_col:
            writer = writer.partitionBy(spec.month_col)
        writer.parquet(self.path(name))

    def _writer(self, df: DataFrame, spec: TableSpec, mode: str):
        writer = self._stored(df, spec).write.mode(mode)
        return writer.partitionBy(spec.month_col) if spec.date_col else writer

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replaces the table's whole contents."""
        spec = self.spec(name, df)
        self._writer(df, spec, "overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Appends rows; an empty batch writes no data file."""
        spec = self.spec(name, df)
        self._writer(df, spec, "append").parquet(self.path(name))

    def replace_day(self, rows: DataFrame, name: str, day: dt.date | str) -> None:
        """Replaces the rows of one date with ``rows`` (all of that date).
        With no rows the date ends up absent; other dates stay as they were.

        The new month is written beside the old one and takes its place when
        the write commits, so a write that fails leaves the month as it was."""
        spec = self.spec(name)
        day = _as_date(day)
        month = day.replace(day=1)
        kept = self.read(name, [month]).where(F.col(spec.date_col) != F.lit(day))
        new_month = kept.unionByName(rows.select(*spec.schema.fieldNames())).checkpoint(eager=True)
        if new_month.limit(1).count():
            (
                new_month.withColumn(spec.month_col, F.lit(month))
                .coalesce(1)
                .sortWithinPartitions(spec.date_col)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(spec.month_col)
                .parquet(self.path(name))
            )
        else:
            self._empty_month(name, month)

    def _empty_month(self, name: str, month: dt.date | None) -> None:
        """A dynamic overwrite replaces only months that it has rows for."""
        spec = self.spec(name)
        folder = f"{self.path(name)}/{spec.month_col}={month.isoformat() if month else UNDATED}"
        self.spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(folder)

    def months_of(self, days: DataFrame, col: str) -> list[dt.date]:
        """The distinct months of a date column: a short list (one entry per
        calendar month touched), used to prune month partitions statically."""
        return [r[0] for r in days.select(F.trunc(col, "month")).distinct().collect() if r[0] is not None]

    def replace_days(self, rows: DataFrame, name: str, days: DataFrame | None = None) -> None:
        """Replaces every date that ``rows`` holds rows for, and those in
        ``days`` (one date column), which end up absent without rows; other
        dates stay."""
        spec = self.spec(name)
        rows = rows.select(*spec.schema.fieldNames()).checkpoint(eager=True)
        replaced = rows.select(spec.date_col)
        replaced = (replaced.union(days) if days is not None else replaced).distinct()
        months = self.months_of(replaced, spec.date_col)
        kept = self.read(name, months).join(replaced, spec.date_col, "left_anti")
        self._replace_months(kept.unionByName(rows), name, months)

    def remove_keys(self, keys: DataFrame, name: str, months: list[dt.date]) -> None:
        """Removes the rows of some months whose key is in ``keys`` (one column)."""
        self._replace_months(self.read(name, months).join(keys, keys.columns[0], "left_anti"), name, months)

    def replace_keys(self, rows: DataFrame, name: str, key: str) -> None:
        """Puts ``rows`` in the place of those that hold their keys, whatever
        date either has, and adds the others. Only the months that a row leaves
        or joins are rewritten; undated rows count as a month of their own."""
        spec = self.spec(name)
        table = self.spark.read.schema(spec.stored_schema).parquet(self.path(name))
        left = table.join(rows.select(key), key, "left_semi").select(spec.month_col)
        touched = [r[0] for r in left.union(rows.select(F.trunc(spec.date_col, "month"))).distinct().collect()]
        inside = F.col(spec.month_col).isin([m for m in touched if m])
        if None in touched:
            inside = inside | F.col(spec.month_col).isNull()
        kept = table.where(inside).join(rows.select(key), key, "left_anti").select(*spec.schema.fieldNames())
        self._replace_months(kept.unionByName(rows.select(*spec.schema.fieldNames())), name, touched)

    def _replace_months(self, rows: DataFrame, name: str, months: list[dt.date | None]) -> None:
        """Writes the new contents of whole months. They take the old ones'
        place when the write commits."""
        spec = self.spec(name)
        merged = rows.select(*spec.schema.fieldNames()).checkpoint(eager=True)
        (
            self._stored(merged, spec)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(spec.month_col)
            .parquet(self.path(name))
        )
        left = {r[0] for r in merged.select(F.trunc(spec.date_col, "month")).distinct().collect()}
        for month in set(months) - left:
            self._empty_month(name, month)

    def publish(self, names: list[str] | None = None, prefix: str = "") -> list[str]:
        """Registers the warehouse's tables as temporary views (``prefix`` +
        name) so they can be queried with SQL; returns the names published.
        Tables not written yet are skipped."""
        published = []
        for name in names or list(self.tables):
            try:
                df = self.read(name)
                df.schema  # resolves the path
            except Exception as err:
                if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                    continue
                raise
            df.createOrReplaceTempView(prefix + name)
            published.append(prefix + name)
        return published
