"""Helpers to safely overwrite selected partitions of a table without scanning the others."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.operators.frames import union_all
from railtally.operators.joins import join_null_safe
from railtally.sources.files import read_text_file, write_text_file
from railtally.sources.scratch import COMPRESSION, generate_unique_name

Partitions = Sequence[str | None]

MAX_OPEN_FILES = 32
ROWS_PER_FILE = 1_000
MAX_SCANS = 3


def get_partition_values(rows: DataFrame, partition_col: str) -> Partitions:
    """Collect the distinct values of a partition column, such as days or buckets, as strings."""
    values = (
        rows.select(partition_col)
        .distinct()
        .select(F.col(partition_col).cast("string"))
    )
    return [value for (value,) in values.collect()]


def filter_partitions(
    rows: DataFrame, partition_col: str, partitions: Partitions
) -> DataFrame:
    """Filter by literal partition values, so other partitions are pruned before file listing."""
    data_type = rows.schema[partition_col].dataType
    predicate = F.col(partition_col).isin(
        [F.lit(v).cast(data_type) for v in partitions if v is not None]
    )
    return rows.filter(
        predicate | F.col(partition_col).isNull() if None in partitions else predicate
    )


def rebalance_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by `columns` before a write; Spark splits oversized partitions."""
    return rows.hint("rebalance", *columns)


def prepare_date_partitioned_write(
    rows: DataFrame, date_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Prepare stored rows for an `unsorted_writer` that partitions them by `date_col`.

    Nested rows are several times larger in a shuffle than in Parquet, so this checks the date
    distribution first and avoids a shuffle where possible. If a task has too many dates for the
    open file limit, the dates are split across up to `MAX_SCANS` scans. If that is not enough, or
    files would average fewer than `ROWS_PER_FILE` rows, it falls back to `rebalance_by`.

    If `rows` is an expensive filter of a DataFrame with the same partitioning, pass that DataFrame
    as `among` to check its dates instead. They give an upper bound on both the open files per task
    and the number of files written.
    """

    def get_scan_index(num_scans: Column | int) -> Column:
        return F.pmod(F.zeroifnull(F.unix_date(date_col)), num_scans)

    source_df = rows if among is None else among
    file_groups = source_df.select(
        F.spark_partition_id().alias("task"), date_col
    ).groupBy("task", date_col)
    (num_scans,) = (
        file_groups.count()
        .withColumn("scans", F.explode(F.sequence(F.lit(1), F.lit(MAX_SCANS))))
        .groupBy("scans", "task", get_scan_index(F.col("scans")))
        .agg(F.count("*").alias("files"), F.sum("count").alias("rows"))
        .groupBy("scans")
        .agg(
            F.max("files").alias("open"),
            (F.sum("rows") / F.sum("files")).alias("file_rows"),
        )
        .filter(
            (F.col("open") < MAX_OPEN_FILES) & (F.col("file_rows") >= ROWS_PER_FILE)
        )
        .agg(F.min("scans"))
        .first()
    )
    if not num_scans:
        return rebalance_by(rows, date_col)
    return union_all(
        rows.filter(get_scan_index(num_scans) == i) for i in range(num_scans)
    )


@contextmanager
def unsorted_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks open one file per partition and sort only beyond `MAX_OPEN_FILES`.

    By default, each task sorts all its rows by partition, which can spill to disk. Only a session
    setting disables the sort, and changing it would affect writes in other threads, so the write
    runs in a copy of the session.
    """
    spark = rows.sparkSession
    view_name = generate_unique_name()
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).write
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def overwriting(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a dynamic overwrite writer, which replaces only the partitions present in `rows`."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*columns)


@dataclass(frozen=True)
class Scope:
    """The key groups affected by a change, and the partitions that contain them."""

    groups: DataFrame
    column: str
    partitions: Partitions

    @classmethod
    def of(cls, rows: DataFrame, partition_col: str, keys: Sequence[str]) -> "Scope":
        """Build a scope from the distinct combinations of `partition_col` and `keys` in `rows`."""
        return cls(
            rows.select(partition_col, *keys).distinct(),
            partition_col,
            get_partition_values(rows, partition_col),
        )

    def inside(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows that belong to the affected groups."""
        return self._match(existing_df, "left_semi")

    def beside(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows in the affected partitions that belong to no affected group."""
        return self._match(existing_df, "left_anti")

    def _match(self, existing_df: DataFrame, how: str) -> DataFrame:
        pruned_df = filter_partitions(existing_df, self.column, self.partitions)
        return join_null_safe(pruned_df, self.groups, self.groups.columns, how)


@dataclass(frozen=True)
class PartitionJournal:
    """A write-ahead journal that keeps a copy of rewritten partitions until they are published.

    Spark overwrites a partition by deleting it and moving the new files in. If the new rows were
    derived from the old ones, a crash between those steps would lose both. Rows are therefore
    written to the journal first, and the next writer completes any interrupted publish.
    """

    spark: SparkSession
    folder: str
    publish: Callable[[DataFrame, Partitions], None]

    def commit(self, rows: DataFrame, partitions: Partitions) -> None:
        self._hold(rows)
        pending = {"partitions": list(partitions), "schema": rows.schema.jsonValue()}
        write_text_file(self.spark, f"{self.folder}/pending.json", json.dumps(pending))
        self.finish()

    def finish(self) -> None:
        """Publish any pending rows and clear the journal."""
        pending_json = read_text_file(self.spark, f"{self.folder}/pending.json")
        if not pending_json:
            return
        pending = json.loads(pending_json)
        reader = self.spark.read.schema(StructType.fromJson(pending["schema"]))
        self.publish(reader.parquet(f"{self.folder}/rows"), pending["partitions"])
        write_text_file(self.spark, f"{self.folder}/pending.json", "")
        self._hold(self.spark.range(0))

    def _hold(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(
            f"{self.folder}/rows", compression=COMPRESSION
        )
