"""The staging lake: raw JSON responses, partitioned by year, month and day."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.functions.columns import all_not_null
from railtally.functions.json_text import on_one_line, parse_array
from railtally.functions.times import year_and_month
from railtally.operators.frames import create_empty_df
from railtally.operators.joins import broadcast_if_small, join_null_safe
from railtally.schemas import RUN_SCHEMA
from railtally.sources.days import ALL_DAYS, DayRange
from railtally.sources.files import glob_paths
from railtally.sources.partitions import (
    PartitionJournal,
    Partitions,
    rebalance_by,
    overwriting,
    get_partition_values,
    filter_partitions,
)
from railtally.sources.responses import FEED_DAY, is_usable, latest_responses
from railtally.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

_DATE_COL = "departure_date"
_PARTITION_COLS = ("year", "month", _DATE_COL)
_PARTITION_SCHEMA = "year string, month string, departure_date date"
_LINE_SCHEMA = f"value string, {_PARTITION_SCHEMA}"
_MANIFEST_SCHEMA = (
    "feed_id bigint, fetch_id bigint, fetched_at timestamp_ntz, http_status int, "
    f"digest string, {_PARTITION_SCHEMA}"
)
_REQUEST_COLS = (*FEED_DAY, "fetch_id", "fetched_at", "http_status")
# Each task writes one file per day in its data. Up to this many days, that costs less than a shuffle.
_DAYS_PER_TASK = 7


class Lake:
    """Stores one response body per feed and day in `<folder>/bodies/year=/month=/departure_date=`.

    Each body is one line of text holding exactly the JSON value that the service returned. Feeds
    share a day's files, since one file per feed and day would create billions of small files. A
    manifest in `receipts` links each request to its line by digest; a manifest entry with a null
    digest is a failed request.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = PartitionJournal(spark, f"{folder}/_journal", self._publish)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark))

    def stage(self, responses: DataFrame, days: DayRange = ALL_DAYS) -> None:
        """Upsert the latest usable response for each feed and day in the range.

        A missing bound defaults to the earliest or latest date in `responses`; it is an error if
        the resulting range is reversed. Only partitions with a response are rewritten. A failed
        request, or a response older than the staged one, leaves the staged body unchanged.
        """
        if days != ALL_DAYS:
            days = days.closed_by(responses, _DATE_COL)
        self._journal.finish()
        in_range_responses = responses.filter(days.holds(_DATE_COL))
        affected_days = get_partition_values(in_range_responses, _DATE_COL)
        if not affected_days:
            return
        existing_paths = glob_paths(self.spark, f"{self.folder}/receipts/year=*/*/*")
        if {path.rpartition("=")[2] for path in existing_paths}.isdisjoint(
            affected_days
        ):
            self._stage_new_days(in_range_responses, affected_days)
        else:
            self._restage(in_range_responses, affected_days)
        log.info("Staged %d days in %s", len(affected_days), self.folder)
        if num_failed := filter_partitions(
            self.failed_requests(), _DATE_COL, affected_days
        ).count():
            log.warning(
                "%d requests for the staged days failed; see failed_requests()",
                num_failed,
            )

    def bodies(self) -> DataFrame:
        """Return every staged line as `body`, with the `departure_date` it was fetched for."""
        lines = read_partitioned_files(
            self.spark, f"{self.folder}/bodies", "text", _LINE_SCHEMA
        )
        return lines.withColumnRenamed("value", "body")

    def runs(
        self, schema: StructType | None = None, days: DayRange = ALL_DAYS
    ) -> DataFrame:
        """Parse the staged bodies into one row per run. `schema` defaults to `RUN_SCHEMA`."""
        return parse_runs(
            self.bodies().filter(days.holds(_DATE_COL)), schema or RUN_SCHEMA
        )

    def receipts(self) -> DataFrame:
        """Return the manifest entry for each staged body."""
        return self._requests().filter(all_not_null("digest"))

    def failed_requests(self) -> DataFrame:
        """Return the failed requests. A status of 200 means the body was invalid."""
        return self._requests().filter(~all_not_null("digest")).select(*_REQUEST_COLS)

    def contents(self) -> DataFrame:
        """Return one row per staged feed and day, with the `run_count` of its body."""
        run_counts = self.bodies().select(
            _DATE_COL,
            _digest(),
            F.json_array_length("body").cast("long").alias("run_count"),
        )
        return (
            self.receipts()
            .join(run_counts.distinct(), [_DATE_COL, "digest"])
            .select(*FEED_DAY, "year", "month", "fetch_id", "run_count")
        )

    def _requests(self) -> DataFrame:
        return read_partitioned_files(
            self.spark, f"{self.folder}/receipts", "parquet", _MANIFEST_SCHEMA
        )

    def _requests_with_bodies(self, days: Partitions) -> DataFrame:
        join_keys = [_DATE_COL, "digest"]
        bodies = filter_partitions(self.bodies(), _DATE_COL, days).select(
            _DATE_COL, _digest(), "body"
        )
        requests = filter_partitions(self._requests(), _DATE_COL, days)
        joined = join_null_safe(
            requests, bodies.dropDuplicates(join_keys), join_keys, "left"
        )
        return joined.select(*_REQUEST_COLS, "body")

    def _stage_new_days(self, responses: DataFrame, days: Partitions) -> None:
        """Write the bodies, then the manifest. New partitions risk no data loss, so skip the journal."""
        digests = responses.select(*_REQUEST_COLS, _usable_body_line()).select(
            *_REQUEST_COLS, _digest()
        )
        manifest = materialize(_get_latest_and_failed_requests(digests, "digest"))
        latest_fetch_ids = broadcast_if_small(
            manifest.filter(all_not_null("digest")).select("fetch_id")
        )
        lines = (
            responses.join(latest_fetch_ids, "fetch_id", "left_semi")
            .select(
                "fetch_id",
                on_one_line("body").alias("body"),
                *year_and_month(_DATE_COL),
                _DATE_COL,
            )
            .distinct()
        )
        self._write(
            _repartition_for_write(lines, days), rebalance_by(manifest, _DATE_COL)
        )

    def _restage(self, responses: DataFrame, days: Partitions) -> None:
        incoming = responses.select(*_REQUEST_COLS, _usable_body_line())
        merged = _get_latest_and_failed_requests(
            incoming.unionByName(self._requests_with_bodies(days)), "body"
        )
        self._journal.commit(
            _repartition_for_write(merged.select("*", _digest()), days), days
        )

    def _publish(self, df: DataFrame, days: Partitions) -> None:
        self._write(df.filter(all_not_null("body")), df.drop("body"))

    def _write(self, lines: DataFrame, manifest: DataFrame) -> None:
        overwriting(lines.select("body", *_PARTITION_COLS), *_PARTITION_COLS).text(
            f"{self.folder}/bodies"
        )
        overwriting(manifest, *_PARTITION_COLS).parquet(f"{self.folder}/receipts")


def _usable_body_line() -> Column:
    return F.when(is_usable(), on_one_line("body")).alias("body")


def _digest() -> Column:
    return F.sha2("body", 256).alias("digest")


def _get_latest_and_failed_requests(requests: DataFrame, content: str) -> DataFrame:
    """Return the latest successful request per feed and day, plus each distinct failed request.

    A request counts as failed if its `content` column is null.
    """
    flagged = requests.withColumn(
        "failure", F.when(F.col(content).isNull(), F.col("fetch_id"))
    )
    return latest_responses(flagged, "failure").select(
        *_REQUEST_COLS, content, *year_and_month(_DATE_COL)
    )


def _repartition_for_write(df: DataFrame, days: Partitions) -> DataFrame:
    return rebalance_by(df, _DATE_COL) if len(days) > _DAYS_PER_TASK else df


def read_partitioned_files(
    spark: SparkSession, folder: str, file_format: str, columns: str
) -> DataFrame:
    """Read the `year=` partitions in `folder`, or return an empty DataFrame if there are none."""
    schema = StructType.fromDDL(columns)
    if not glob_paths(spark, f"{folder}/year=*"):
        return create_empty_df(spark, schema)
    return spark.read.load(folder, file_format, schema)


def parse_runs(bodies: DataFrame, schema: StructType, *extra_cols: Column) -> DataFrame:
    """Explode the JSON array in each `body` into one row per element, followed by `extra_cols`.

    Missing fields are null and unknown fields are ignored. A type mismatch anywhere in the
    schema fails the job, even in a column that the caller later drops.
    """
    return bodies.select(F.inline(parse_array("body", schema)), *extra_cols)


def read_day_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read runs from an archive of one JSON array per file, such as `<year>/<month>/<day>.json`."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return parse_runs(
        files.select(F.decode("content", encoding).alias("body")), schema or RUN_SCHEMA
    )
