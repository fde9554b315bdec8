"""Input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally import schemas

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Input:
    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1_000
    ) -> DataFrame:
        """Stream the table's files as they arrive, regardless of modification time."""
        reader = spark.readStream.schema(self.schema).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # A file stream accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


TRAIN_RUNS = Input("train_runs", schemas.RUN_SCHEMA)
FINAL_RUNS = Input("final_runs", schemas.RUN_SCHEMA)
FEED_RESPONSES = Input("feed_responses", schemas.RESPONSE_SCHEMA)
RUN_UPDATES = Input("run_updates", schemas.RUN_UPDATE_SCHEMA)
STOP_REPORTS = Input("stop_reports", schemas.STOP_REPORT_SCHEMA)
STATIONS = Input("stations", schemas.STATION_SCHEMA)
CAUSE_CODES = Input("cause_codes", schemas.CAUSE_CODE_SCHEMA)
CORRIDORS = Input("corridors", schemas.CORRIDOR_SCHEMA)
