"""Stored Parquet tables in a warehouse folder.

A table is a folder of Parquet files, optionally partitioned by a date column.
A table that is replaced whole keeps each version in a folder of its own; the
newest one that Spark has marked complete is the table, so that a stopped write
changes nothing.  Replacing some dates of a table makes a new version too, so that each date shows
either its old rows or its new ones.  A process removes old versions that it made itself; others
stay until the owner of the warehouse removes them.
Silver and raw carry a helper date column for partitioning that readers drop, so
the stored schemas stay those of ``cumulus.schemas``.  Reads name the schema
explicitly (no inference) and may restrict the partitions they read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.schemas import TableSpec
from cumulus.session import fresh_folder

# When a load touches more dates than this, its reads of stored keys skip
# partition pruning and scan the key columns of the whole table instead.
MAX_PRUNED_DATES = 5000
# Target rows per written file within a date partition.
ROWS_PER_FILE = 2_000_000
# Spark passes over folders with a leading underscore, so rows stored before the first version stay apart.
VERSION = "_version-"
# Versions that one process made are removed again once so many newer ones are complete.
KEPT_VERSIONS = 3


def file_time() -> Column:
    """When the file that holds a row was stored, in microseconds."""
    return F.unix_micros("_metadata.file_modification_time")


class Warehouse:
    """Tables under one root folder, one sub-folder per table.

    With ``database``, every table that a load creates or fills can also be queried by its
    name in that database, by any session that shares the catalog.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._named: dict[str, str] = {}
        self._made: dict[str, list[str]] = {}
        if database is not None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def path(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"{self.root}/{name}"

    def exists(self, spec: TableSpec | str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(spec))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def _versions(self, spec: TableSpec | str, complete: bool = False) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path(spec))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = [s.getPath().getName() for s in fs.listStatus(root)]
        done = lambda name: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(spec)}/{name}/_SUCCESS"))
        return sorted(name for name in found if name.startswith(VERSION) and (not complete or done(name)))

    def current(self, spec: TableSpec | str) -> str:
        """The folder that holds the table's rows now."""
        versions = self._versions(spec, complete=True)
        return f"{self.path(spec)}/{versions[-1]}" if versions else self.path(spec)

    @staticmethod
    def stored_schema(spec: TableSpec) -> T.StructType:
        if spec.partition_by and spec.partition_by not in spec.columns:
            return T.StructType(spec.schema.fields + [T.StructField(spec.partition_by, T.DateType())])
        return spec.schema

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create an empty table (its folder); an existing table is left alone.

        Reads name the schema, so an empty folder reads as an empty table.
        """
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(spec))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            fs.mkdirs(jpath)
        self._keep_name(spec)

    def read(self, spec: TableSpec, dates: Iterable | None = None, keep_partition: bool = False, since: int | None = None) -> DataFrame:
        """Read a table; ``dates`` restricts a date-partitioned table to those partitions.

        ``since`` (see ``newest_file``) leaves out files stored earlier, which Spark then doesn't open.
        """
        if not self.exists(spec):
            df = self.spark.createDataFrame([], self.stored_schema(spec))
        else:
            df = self.spark.read.schema(self.stored_schema(spec)).parquet(self.current(spec))
        if dates is not None and spec.partition_by:
            df = df.where(F.col(spec.partition_by).isin(list(dates)))
        if since is not None and self.exists(spec):
            df = df.where(file_time() >= since)
        cols = spec.columns
        if keep_partition and spec.partition_by and spec.partition_by not in cols:
            cols = cols + [spec.partition_by]
        return df.select(*cols)

    def with_partition(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.partition_by and spec.partition_by in df.columns and spec.partition_by not in spec.columns:
            return df.select(*spec.columns, spec.partition_by)
        df = df.select(*spec.columns)
        if spec.partition_by and spec.partition_by not in spec.columns:
            df = df.withColumn(spec.partition_by, F.expr(spec.partition_expr))
        return df

    def _writer(self, spec: TableSpec, df: DataFrame, mode: str, rows: int | None = None, dates: int | None = None):
        out = self.with_partition(spec, df)
        if not spec.partition_by:
            return out.write.mode(mode)
        if rows is not None:
            # Cluster each date's rows into a few tasks so a date gets a few
            # large files instead of one small file per task.  The number of
            # tasks per date grows with the rows per date, so no single task
            # ever takes a whole large date.
            per_date = max(1, rows // max(1, dates or 1))
            salts = max(1, -(-per_date // ROWS_PER_FILE))
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in spec.columns]), F.lit(salts))
            out = out.repartition(F.col(spec.partition_by), salt)
        return out.write.mode(mode).partitionBy(spec.partition_by)

    def append(self, spec: TableSpec, df: DataFrame, rows: int | None = None, dates: int | None = None) -> None:
        self._writer(spec, df, "append", rows, dates).parquet(self.current(spec))
        self._keep_name(spec)

    def overwrite(self, spec: TableSpec, df: DataFrame, rows: int | None = None, dates: int | None = None) -> None:
        """Replace the table by ``df`` in one step, the completion of a new version."""
        last = max((int(name.removeprefix(VERSION)) for name in self._versions(spec)), default=0)
        new = f"{self.path(spec)}/{VERSION}{last + 1:08d}"
        self._writer(spec, df, "error", rows, dates).parquet(new)
        self._keep_name(spec)
        made = self._made.setdefault(spec.name, [])
        made.append(new)
        while len(made) > KEPT_VERSIONS:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def replace_partitions(self, spec: TableSpec, df: DataFrame, dates: list | None = None) -> None:
        """Replace only the date partitions that ``df`` has rows for; ``dates`` names them if they are known.

        All dates switch in one step.  The other dates are copied, which suits tables of
        statistics, far smaller than what they are computed from.
        """
        date = F.col(spec.partition_by)
        stored = self.read(spec, keep_partition=True)
        if dates is not None:
            kept = stored.where(~date.isin(dates)) if dates else stored
        else:
            kept = stored.join(self.with_partition(spec, df).select(date).distinct(), spec.partition_by, "left_anti")
        self.overwrite(spec, kept.select(*spec.columns).unionByName(df.select(*spec.columns)), rows=stored.count() + df.count())

    def newest_file(self, spec: TableSpec, since: int | None = None) -> int | None:
        """When the newest file of a table was stored (microseconds), among those stored at ``since`` or later."""
        return self.read(spec, since=since).agg(F.max(file_time())).first()[0] if self.exists(spec) else None

    def count(self, spec: TableSpec) -> int:
        return self.read(spec).count()

    def _keep_name(self, spec: TableSpec) -> None:
        """Publish a table in the warehouse's database, once for each folder that holds its rows."""
        at = self.current(spec)
        if self.database is not None and self._named.get(spec.name) != at:
            self.publish(spec)
            if not self.read(spec).isEmpty():
                self._named[spec.name] = at

    def publish(self, spec: TableSpec) -> None:
        """Let queries use the table by name, as a view in the catalog.

        The view sees rows appended later.  In a warehouse with a database the loads call
        this themselves; otherwise publish again after a load that replaces the table, and after
        the first load of one that was empty.  A name that another table has is refused.
        """
        name = f"`{self.database}`.`{spec.name}`" if self.database is not None else f"`{spec.name}`"
        typed = [(f"`{f.name}`", f.dataType.simpleString()) for f in spec.schema.fields]
        if self.read(spec).isEmpty():
            source = f"(SELECT {', '.join(f'CAST(NULL AS {kind}) AS {column}' for column, kind in typed)}) WHERE false"
        else:
            source = f"parquet.`{self.current(spec)}`"
        if self.database is not None and self.spark.catalog.tableExists(name):
            known = self.spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'folder'").first()
            if known is None or known.value != self.path(spec):
                raise ValueError(f"{name} is already the name of another table")
        columns = ", ".join(f"CAST({column} AS {kind}) AS {column}" for column, kind in typed)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('folder' = '{self.path(spec)}') AS SELECT {columns} FROM {source}")


def spread(df: DataFrame) -> DataFrame:
    """Give an input with fewer partitions than cores one partition per core.

    A small table stored as one file arrives as a single partition, and the
    JSON parsing after it would run on one core.  A large input already has
    at least one split per core and is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stage(df: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but stores compressed,
    columnar files, which later steps read with column pruning and split
    across tasks.  Metrics observed on ``df`` are collected by the write.
    Each call takes a fresh folder; nothing is deleted.
    """
    spark = df.sparkSession
    path = f"{fresh_folder(spark, 'staging')}/{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
