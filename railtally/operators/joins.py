"""Joins that keep task sizes bounded when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import all_of, is_true, all_not_null
from railtally.functions.times import period_index

MAX_BROADCAST_ROWS = 500_000
BLOCK_ROWS = 500
_TIME_BUCKET_SECONDS = 60
_WORD_BITS = 64


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if `df` has at most `limit` rows, and a sort-merge join otherwise.

    This triggers a count, so `df` should be narrow and materialized.
    """
    return F.broadcast(df) if df.count() <= limit else df.hint("merge")


def flag_possible_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_ROWS,
    also: Column | bool = False,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Add `may_repeat`, which is true for all rows with duplicate `keys` and a few false positives.

    Only key hashes are shuffled, and `df` is scanned twice. Each duplicate hash sets a bit in a
    broadcast bitmap of at most `limit` words; the false positive rate rises as it fills. Rows
    matching `also` are flagged like duplicates. If `repeats` already lists all the keys to flag,
    the duplicate detection scan is skipped.

    A filter on `may_repeat` makes the lookup an inner join, so if the bitmap is empty, Spark does
    not scan `df` for that filter at all.
    """
    key_hash = F.col("_digest")
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(limit))
    bit_index = F.pmod(key_hash, F.lit(_WORD_BITS)).cast("int")
    hashed = df.withColumn("_digest", F.xxhash64(*keys))
    if repeats is None:
        should_flag = (F.count("*") > 1) | F.bool_or(F.lit(also))
        flagged_hashes = (
            hashed.groupBy(key_hash).agg(should_flag.alias("_marked")).filter("_marked")
        )
    else:
        flagged_hashes = repeats.select(F.xxhash64(*keys).alias("_digest"))
    bitmap = flagged_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "_bits"
        )
    )
    return hashed.join(
        F.broadcast(bitmap), word_index == F.col("_word"), "left"
    ).select(
        *df.columns,
        (all_not_null("_word") & is_true(F.getbit("_bits", bit_index) == 1)).alias(
            "may_repeat"
        ),
    )


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str], repeats: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` are guaranteed unique and possible duplicates."""
    flagged = flag_possible_duplicates(df, keys, repeats=repeats)
    may_repeat = F.col("may_repeat")
    return flagged.filter(~may_repeat).drop("may_repeat"), flagged.filter(
        may_repeat
    ).drop("may_repeat")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_skew_aware(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to aggregates grouped by the join keys, letting Spark split skewed partitions.

    Spark only does so when both sides come directly from a shuffle, and a plain join would reuse
    the partitioning of the aggregates. A null-safe join partitions differently, forcing a shuffle.
    """
    return join_null_safe(df, aggregates.filter(all_not_null(*keys)), keys, how)


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Perform a salted inner join that spreads the matches of a hot key over many tasks.

    Spark detects skew by input size, so it misses keys with few rows but high fan-out. Each key's
    left rows are hashed into blocks of about `block_rows`, and its right rows replicated to each.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    block_id = F.pmod(F.xxhash64(left_id), "_blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    salted_left = join_skew_aware(left, block_counts, keys).withColumn(
        "_block", block_id
    )
    replicated_right = join_skew_aware(right, block_counts, keys).withColumn(
        "_block", all_block_ids
    )
    salted_keys = [*keys, "_block"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_left.drop("_blocks")
        .repartition(num_partitions, *salted_keys)
        .join(
            replicated_right.drop("_blocks").repartition(num_partitions, *salted_keys),
            salted_keys,
        )
        .drop("_block")
    )


def join_asof_forward(
    left: DataFrame, right: DataFrame, key: str, tolerance_seconds: int
) -> DataFrame:
    """Perform a forward as-of join on `key`, matching each left row to the next right row.

    `left` has `ready_at` and `right` has `offered_at`, both in whole seconds. The match is the
    earliest right row from `ready_at` through `tolerance_seconds` later, with ties broken by the
    smallest `offer`. Unmatched left rows are dropped.

    Right rows are deduplicated to one per key and second, each covering the interval since the
    previous one. Intervals are split into one-minute buckets, so a left row is compared with at
    most 61 right rows and no window partition spans more than two periods, regardless of skew.
    """
    offered_at = F.col("offered_at")
    period = F.col("_period")
    period_seconds = tolerance_seconds + 1
    min_ready_at = offered_at - tolerance_seconds
    periods = F.sequence(
        period_index(min_ready_at, period_seconds),
        period_index(offered_at, period_seconds),
    )
    prev_offered_at = F.lag(offered_at).over(
        Window.partitionBy(key, "_period").orderBy(offered_at)
    )
    buckets = F.sequence(
        period_index("_from", _TIME_BUCKET_SECONDS),
        period_index("_to", _TIME_BUCKET_SECONDS),
    )
    intervals = (
        right.groupBy(key, "offered_at")
        .agg(F.min("offer").alias("offer"))
        .withColumn("_period", F.explode(periods))
        .withColumn(
            "_from",
            F.greatest(prev_offered_at + 1, min_ready_at, period * period_seconds),
        )
        .withColumn("_to", F.least(offered_at, (period + 1) * period_seconds - 1))
        .filter(F.col("_from") <= F.col("_to"))
        .withColumn("_cell", F.explode(buckets))
    )
    return (
        left.withColumn("_cell", period_index("ready_at", _TIME_BUCKET_SECONDS))
        .join(intervals, [key, "_cell"])
        .filter(F.col("ready_at").between(F.col("_from"), F.col("_to")))
        .select(*left.columns, "offered_at", "offer")
    )
