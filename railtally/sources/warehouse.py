"""Layered Parquet tables, registered in the Spark catalog as `<namespace>_<layer>.<name>`."""

import json
import re
import secrets
from collections.abc import Mapping, Sequence
from contextlib import nullcontext, suppress
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.operators.frames import create_empty_df
from railtally.operators.joins import join_null_safe
from railtally.sources.files import (
    qualify_path,
    glob_paths,
    read_text_file,
    write_text_file,
)
from railtally.sources.partitions import (
    PartitionJournal,
    Partitions,
    Scope,
    rebalance_by,
    overwriting,
    get_partition_values,
    unsorted_writer,
    filter_partitions,
)
from railtally.sources.scratch import (
    COMPRESSION,
    is_local,
    get_shared_folder,
    generate_unique_name,
)

_SLOTS = ("a", "b")
_METADATA_FILE = "_table.json"
_STAMP_PROPERTY = "railtally.stamp"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The partition column holds a date or a bucket number.

    The `description` and column `comments` are persisted whenever the table is replaced.
    """

    layer: str
    name: str
    partition: str | None = None
    description: str = field(default="", compare=False)
    comments: Mapping[str, str] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class _CommitMarker:
    """Table metadata that marks the write to a slot as committed."""

    number: int
    stamp: str
    columns: str
    partition: str | None
    description: str

    @property
    def slot(self) -> str:
        return _SLOTS[self.number % len(_SLOTS)]


class Warehouse:
    """The tables of one namespace, stored under `<root>/<namespace>/<layer>/<name>`.

    Each table directory has two slots. Replacing a table writes the data to the inactive slot and
    then adds a commit marker with the schema, so a failed write leaves the previous version
    active. The markers also let a session with an empty catalog discover the tables. Concurrent
    writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
            raise ValueError(f"A namespace must be a plain SQL name, not {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.root = qualify_path(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        )
        if not root and self.root.startswith("file:") and not is_local(spark):
            raise RuntimeError(
                "Give a root or spark.sql.warehouse.dir that all executors reach"
            )
        self.folder = f"{self.root}/{namespace}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, generate_unique_name(), get_shared_folder(spark))

    def in_session(self, spark: SparkSession) -> "Warehouse":
        return type(self)(spark, self.namespace, self.root)

    def name_of(self, table: Table) -> str:
        return f"{self.namespace}_{table.layer}.{table.name}"

    def path_of(self, table: Table) -> str:
        """Return the directory containing the table's current data files."""
        return f"{self._home(table)}/{self._built(table).slot}"

    def description_of(self, table: Table) -> str:
        return self._built(table).description

    def has(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._edition(table) is not None

    def tables(self) -> list[Table]:
        """List all tables stored in this warehouse."""
        marker_paths = glob_paths(self.spark, f"{self.folder}/*/*/*/{_METADATA_FILE}")
        table_ids = dict.fromkeys(
            tuple(path.split("/")[-4:-2]) for path in marker_paths
        )
        return [
            Table(*table_id, marker.partition, marker.description)
            for table_id in table_ids
            if (marker := self._edition(Table(*table_id)))
        ]

    def read(self, table: Table) -> DataFrame:
        self._register(table)
        return self.spark.table(self.name_of(table))

    def read_for_update(self, table: Table) -> DataFrame:
        """Complete any interrupted commit, then read the table. For use by the table's writer."""
        self._journal(table).finish()
        return self.read(table)

    def outranking(
        self, table: Table, df: DataFrame, key_cols: Sequence[str], rank: Column
    ) -> DataFrame:
        """Return rows whose key is new to their partition or stored there with a lower `rank`."""
        if not self.has(table):
            return df
        join_keys = [table.partition, *key_cols]
        partitions = get_partition_values(df, table.partition)
        stored_df = filter_partitions(
            self.read_for_update(table), table.partition, partitions
        )
        ranks_df = stored_df.select(*join_keys, rank.alias("_held_rank"))
        stored_rank = F.col("_held_rank")
        return (
            join_null_safe(df, ranks_df, join_keys, "left")
            .filter(stored_rank.isNull() | (rank > stored_rank))
            .drop("_held_rank")
        )

    def sql(
        self, statement: str, returns: bool = False, writes: bool = False
    ) -> DataFrame | None:
        """Register all stored tables in the catalog and run one Spark SQL statement.

        The result is returned only if `returns` is set. Statements other than queries, SHOW,
        DESCRIBE and EXPLAIN are rejected unless `writes` is set, in which case they run eagerly.
        """
        for table in self.tables():
            self._register(table)
        if not writes and not re.match(
            r"\s*(SHOW|DESC|DESCRIBE|EXPLAIN)\s", statement, re.I
        ):
            try:
                self.spark.sql(f"DESCRIBE QUERY {statement}")
            except ParseException as exc:
                raise ValueError(
                    f"Not a valid query, and writes are off: {statement}"
                ) from exc
        result = self.spark.sql(statement)
        return result if returns else None

    def replace(self, table: Table, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Create or overwrite the table, including its schema, and return the stored rows.

        Set `arranged` to skip the shuffle and sort when each task already holds rows for only a
        few table partitions.
        """
        schema = StructType()
        for column in df.schema.toNullable():
            comment = table.comments.get(column.name)
            schema.add(
                column.name, column.dataType, metadata=comment and {"comment": comment}
            )
        previous_marker = self._edition(table)
        stamp = generate_unique_name()
        version = previous_marker.number + 1 if previous_marker else 0
        marker = _CommitMarker(
            version, stamp, schema.toDDL(), table.partition, table.description
        )

        if table.partition and not arranged:
            df = rebalance_by(df, table.partition)
        path = f"{self._home(table)}/{marker.slot}"
        with unsorted_writer(df) if arranged else nullcontext(df.write) as writer:
            writer.options(partitionOverwriteMode="static", compression=COMPRESSION)
            writer.parquet(path, mode="overwrite", partitionBy=table.partition)
        write_text_file(
            self.spark, f"{path}/{_METADATA_FILE}", json.dumps(asdict(marker))
        )
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Partitions
    ) -> None:
        """Overwrite `partitions` with `df`, which must not read from the target table."""
        if not self.has(table):
            self.replace(table, df)
        elif partitions:
            self._journal(table).finish()
            self._publish(table, rebalance_by(df, table.partition), partitions)

    def replace_groups(self, table: Table, scope: Scope, df: DataFrame) -> None:
        """Delete the stored groups in `scope` and insert `df`, whose rows must be in that scope."""
        if not self.has(table):
            self.replace(table, df)
        elif scope.partitions:
            merged_df = scope.beside(self.read_for_update(table)).unionByName(df)
            self._journal(table).commit(
                rebalance_by(merged_df, table.partition), scope.partitions
            )

    def append_missing(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Deduplicate `df` and append the rows whose key is not already in their partition.

        Rows that share a key are assumed to be exact duplicates.
        """
        join_keys = [table.partition, *key_cols]
        distinct_df = df.distinct()
        if not self.has(table):
            self.replace(table, distinct_df)
        elif partitions := get_partition_values(df, table.partition):
            self._add_partitions(table, partitions)
            stored_keys_df = filter_partitions(
                self.read(table), table.partition, partitions
            ).select(*join_keys)
            new_df = join_null_safe(distinct_df, stored_keys_df, join_keys, "left_anti")
            writer = rebalance_by(new_df, table.partition).write.partitionBy(
                table.partition
            )
            # Use a random attempt ID to avoid committing files left behind by a killed append.
            writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            writer.parquet(self.path_of(table), mode="append", compression=COMPRESSION)

    def _journal(self, table: Table) -> PartitionJournal:
        return PartitionJournal(
            self.spark, f"{self.path_of(table)}/_journal", partial(self._publish, table)
        )

    def _publish(self, table: Table, df: DataFrame, partitions: Partitions) -> None:
        def list_data_files(directory: str) -> set[str]:
            return set(glob_paths(self.spark, f"{directory}/*.parquet"))

        self._add_partitions(table, partitions)
        path = self.path_of(table)
        partition_dirs = [
            f"{path}/{table.partition}={value or _NULL_PARTITION}"
            for value in partitions
        ]
        old_files = {
            directory: list_data_files(directory) for directory in partition_dirs
        }
        overwriting(df, table.partition).parquet(path, compression=COMPRESSION)
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        empty_df = create_empty_df(self.spark, df.drop(table.partition).schema)
        for directory in partition_dirs:
            if old_files[directory] & list_data_files(directory):
                empty_df.write.parquet(directory, mode="overwrite")

    def _add_partitions(self, table: Table, partitions: Partitions) -> None:
        """Register partitions before writing, so a failure cannot leave them out of the catalog."""
        self._register(table)
        clauses = " ".join(
            f"PARTITION ({table.partition} = {_sql_literal(v)})" for v in partitions
        )
        self.spark.sql(f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {clauses}")

    def _home(self, table: Table) -> str:
        return f"{self.folder}/{table.layer}/{table.name}"

    def _edition(self, table: Table) -> _CommitMarker | None:
        """Return the latest fully written commit marker, or None if there is none."""
        markers = []
        for slot in _SLOTS:
            with suppress(json.JSONDecodeError):
                marker_json = read_text_file(
                    self.spark, f"{self._home(table)}/{slot}/{_METADATA_FILE}"
                )
                markers.append(_CommitMarker(**json.loads(marker_json)))
        return max(markers, key=lambda marker: marker.number, default=None)

    def _built(self, table: Table) -> _CommitMarker:
        if not (marker := self._edition(table)):
            raise LookupError(
                f"Table {self.name_of(table)} has not been built in {self.folder}"
            )
        return marker

    def _register(self, table: Table) -> None:
        """Sync the catalog entry with the table's latest committed version."""
        sql, catalog = self.spark.sql, self.spark.catalog
        name = self.name_of(table)
        marker = self._built(table)
        if catalog.tableExists(name):
            if (
                sql(f"SHOW TBLPROPERTIES {name} ('{_STAMP_PROPERTY}')")
                .collect()[0]
                .value
                == marker.stamp
            ):
                catalog.refreshTable(name)
                return
            # The table is external, so dropping it removes the catalog entry but keeps the files.
            sql(f"DROP TABLE {name}")
        layer_location = _sql_literal(f"{self.folder}/{table.layer}")
        sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace}_{table.layer} LOCATION {layer_location}"
        )
        partition_clause = (
            f"PARTITIONED BY ({marker.partition})" if marker.partition else ""
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({marker.columns}) USING parquet {partition_clause} "
            f"LOCATION {_sql_literal(self.path_of(table))} COMMENT {_sql_literal(marker.description)} "
            f"TBLPROPERTIES ('{_STAMP_PROPERTY}' = '{marker.stamp}')"
        )
        if partition_clause:
            catalog.recoverPartitions(name)


def _sql_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
