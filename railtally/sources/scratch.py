"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railtally.sources.files import write_bytes

COMPRESSION = "zstd"
_STEPS_PER_TABLE = 6
_LIBRARY_ARCHIVE = "railtally-library.zip"
_ship_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share a file system."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="railtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name() -> str:
    return f"railtally_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet for compact storage, fast counts and pruned reads."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_step(state_df: DataFrame, step: int) -> DataFrame:
    """Materialize the intermediate state of an iterative self-join.

    A checkpoint inherits its plan's size estimate, and each self-join squares that estimate until
    the number is large enough to stall query planning. The state is therefore written to Parquet
    every few steps, which is slower but resets the estimate to the actual size.
    """
    return (
        materialize(state_df)
        if step % _STEPS_PER_TABLE
        else materialize_as_parquet(state_df)
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can import it without an install."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive Spark already distributes.
        if not package_dir.is_dir() or any(
            f.endswith(_LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark)}/{_LIBRARY_ARCHIVE}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
