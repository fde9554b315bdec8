"""Tests that Python tasks receive batches of bounded size and that groups are never split."""

from itertools import pairwise

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from railtally.llm.tasks import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    map_batches,
    map_groups,
    with_computed_columns,
)
from tests.compare import assert_rows
from tests.llm.corpus import table

TEXT_BYTES = 100_000
TEXT_COUNT = 400


def long_texts(spark):
    return spark.range(TEXT_COUNT, numPartitions=1).select(
        F.rpad("id", TEXT_BYTES, "x").alias("text")
    )


def test_map_batches_limits_batch_size_without_dropping_rows(spark):
    def measure_sizes(batches):
        return ([[len(batch) * TEXT_BYTES]] for batch in batches)

    sizes_df = map_batches(long_texts(spark.newSession()), measure_sizes, "bytes long")
    max_bytes, total_bytes = sizes_df.agg(F.max("bytes"), F.sum("bytes")).first()
    assert (
        max_bytes <= MAX_BATCH_BYTES + TEXT_BYTES
        and total_bytes == TEXT_COUNT * TEXT_BYTES
    )


def test_with_computed_columns_limits_buffer_size(spark):
    def measure_sizes(texts):
        return [pc.binary_length(texts), [texts.get_total_buffer_size()] * len(texts)]

    texts_df = long_texts(spark.newSession())
    sizes_df = with_computed_columns(
        texts_df, F.col("text"), measure_sizes, "bytes long, held long"
    )
    max_bytes, total_bytes = sizes_df.agg(F.max("held"), F.sum("bytes")).first()
    assert (
        max_bytes <= MAX_BATCH_BYTES + 2 * TEXT_BYTES
        and total_bytes == TEXT_COUNT * TEXT_BYTES
    )


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "32m")
    map_batches(long_texts(session), lambda batches: [], "bytes long")
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "32m"


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_map_groups_keeps_groups_intact_with_bounded_buffering(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    group_sizes = [3, 3, 6, 1, 1, 7, 2, 4]
    rows = [
        (key, position)
        for key, size in enumerate(group_sizes)
        for position in range(size)
    ]

    def summarize_groups(batch, bounds):
        for start, stop in pairwise(bounds):
            group = batch[start:stop]
            yield group["key"][:1], [group["place"].to_pylist()], [len(batch)]

    df = table(session, "key long, place long", reversed(rows))
    result_df = map_groups(
        df,
        ["key"],
        summarize_groups,
        "key long, places array<long>, held int",
        ["place"],
    )
    assert_rows(
        result_df.drop("held"),
        [(key, list(range(size))) for key, size in enumerate(group_sizes)],
    )
    assert result_df.agg(F.max("held")).first()[0] < max(group_sizes) + batch_rows
