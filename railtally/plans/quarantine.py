"""Quarantine invalid input with a rejection reason, so that it does not block valid records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.keys import RUN_KEY, run_key_string
from railtally.functions.times import parse_date
from railtally.operators.joins import broadcast_if_small
from railtally.plans.build import Outcome, validate_table, write_bronze
from railtally.quality.checks import TableChecks
from railtally.quality.suite import BRONZE_CHECKS, run_failure_conditions
from railtally.session import run_concurrently
from railtally.sources.responses import is_loadable, judge_responses
from railtally.sources.scratch import materialize
from railtally.sources.warehouse import Table, Warehouse

REJECTED_RUNS = Table("quarantine", "runs")
REJECTED_RESPONSES = Table("quarantine", "responses", partition="departure_date")


def split_valid_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into a set that passes the bronze checks, and rejected rows with a `verdict`.

    A row that fails a row-level check is labeled with that failure. The rest are deduplicated by
    run key: older versions are `superseded`, and all but one row at the highest version are a
    `repeat`. A surviving row whose malformed date gives it another survivor's `route_sk` is a
    `key_clash`.

    Identical rows can only be distinguished by a generated id, which is stable once materialized.
    Only invalid rows and rows with duplicate keys are materialized. Deduplication uses an aggregate
    and a join, so a run's duplicates are never all shuffled to one task.
    """
    key_cols = list(RUN_KEY)
    failure_reason = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in run_failure_conditions().items()
        )
    )
    flagged_runs = runs.withColumns(
        {"fault": failure_reason, "key_text": run_key_string()}
    )
    is_valid = F.col("fault").isNull()
    key_counts = (
        flagged_runs.filter(is_valid)
        .groupBy("key_text")
        .agg(F.count("*").alias("rivals"))
    )
    duplicate_keys = broadcast_if_small(
        materialize(key_counts.filter(F.col("rivals") > 1))
    )
    flagged_runs = flagged_runs.join(duplicate_keys, "key_text", "left")
    is_invalid_or_duplicate = ~is_valid | F.col("rivals").isNotNull()

    reject_candidates = materialize(
        flagged_runs.filter(is_invalid_or_duplicate).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    latest_versions = materialize(
        reject_candidates.filter(is_valid)
        .groupBy(key_cols)
        .agg(F.max(F.struct("version", "id")).alias("winner"))
        .withColumn(
            "namesakes", F.count("*").over(Window.partitionBy(run_key_string()))
        )
    )
    has_key_collision = (F.col("namesakes") > 1) & parse_date("departureDate").isNull()
    dedup_status = (
        F.when(~F.col("version").eqNullSafe(F.col("winner.version")), "superseded")
        .when(F.col("id") != F.col("winner.id"), "repeat")
        .when(has_key_collision, "key_clash")
        .otherwise("accepted")
    )
    classified_runs = reject_candidates.join(
        broadcast_if_small(latest_versions), key_cols, "left"
    ).select(*runs.columns, F.coalesce("fault", dedup_status).alias("verdict"))
    is_accepted = F.col("verdict") == "accepted"
    valid_unique_runs = flagged_runs.filter(~is_invalid_or_duplicate).select(
        *runs.columns
    )
    return valid_unique_runs.union(
        classified_runs.filter(is_accepted).drop("verdict")
    ), classified_runs.filter(~is_accepted)


def quarantine_runs(
    warehouse: Warehouse, runs: DataFrame, checks: TableChecks = BRONZE_CHECKS
) -> Outcome:
    """Overwrite bronze with the accepted runs and the quarantine table with the rejected runs.

    Both are written before bronze is validated. Raises `RuntimeError` if a check still fails.
    """
    accepted, rejected = split_valid_runs(runs)
    bronze, _ = run_concurrently(
        warehouse.spark,
        lambda: write_bronze(warehouse, accepted),
        lambda: warehouse.replace(REJECTED_RUNS, rejected),
    )
    result = validate_table(bronze, checks)
    if failures := [
        f"{row.check_name} on {row.column_name}" for row in result.failed_checks
    ]:
        raise RuntimeError(
            f"The accepted runs fail their checks: {', '.join(failures)}"
        )
    return result


def quarantine_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Quarantine unloadable responses as is, and return each request's `verdict` and `run_count`.

    Bodies are parsed once, in the tasks that read them. Only rejected bodies are passed downstream.
    """
    run_count = F.array_size("runs").cast("long")
    classified_responses = materialize(
        judge_responses(responses).withColumn("run_count", run_count).drop("runs")
    )
    rejected = classified_responses.filter(~is_loadable()).drop("run_count")
    warehouse.append_missing(REJECTED_RESPONSES, rejected, ["fetch_id"])
    return classified_responses.select(
        "fetch_id", "feed_id", "departure_date", "verdict", "run_count"
    ).distinct()
