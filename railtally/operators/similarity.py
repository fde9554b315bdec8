"""Exact set similarity join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import fingerprint
from railtally.operators.joins import join_in_blocks, join_skew_aware
from railtally.sources.scratch import materialize


def _with_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _bitmap_signature(items_column: str) -> Column:
    """Build a 64-bit XOR signature. Hamming distance is at most the number of differing items."""
    one = F.lit(1).cast("long")

    def flip_bit(bits: Column, item: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.pmod(F.hash(item), F.lit(64)))
        )

    return F.aggregate(items_column, F.lit(0).cast("long"), flip_bit)


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of distinct, pre-sorted `items` arrays with a Jaccard index >= `threshold`.

    Returns the `lesser` and the `greater` array, their `shared` item count and their `similarity`.

    Candidates come from prefix and position filtering (Xiao, Wang, Lin and Yu, 2008). With items
    ordered by ascending frequency, two similar sets must have overlapping prefixes, so items in
    nearly all sets generate no candidates. A bitmap filter (Sandes, Teodoro and Melo, 2020) prunes
    most remaining false positives within the join. There are no false negatives.
    """

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    signature_columns = {"id": fingerprint("items"), "bits": _bitmap_signature("items")}
    sets = materialize(sets.select("items").distinct().withColumns(signature_columns))
    set_items = sets.select(
        "id",
        "bits",
        F.array_size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    item_frequencies = set_items.groupBy("item").agg(F.count("*").alias("sets"))
    frequency_window = Window.partitionBy("id").orderBy("sets", "item")
    size = F.col("size")
    remaining = F.col("remaining")
    prefixes = materialize(
        join_skew_aware(set_items, item_frequencies, ["item"])
        .withColumn("remaining", size + 1 - F.row_number().over(frequency_window))
        .filter(meets_threshold(remaining, size, remaining))
        .select("item", "id", "bits", "size", "remaining")
    )

    index_prefixes = prefixes.filter(meets_threshold(remaining, size, size))
    probe_prefixes = _with_other_prefix(prefixes, "id", "bits", "size", "remaining")
    other_size = F.col("other_size")
    hamming_distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    max_overlap = F.least(
        remaining, "other_remaining", (size + other_size - hamming_distance) / 2
    )
    candidates = (
        join_in_blocks(index_prefixes, probe_prefixes, ["item"], "id")
        .filter(meets_threshold(max_overlap, size, other_size))
        .filter(F.struct(size, "id") < F.struct(other_size, "other_id"))
        .select("id", "other_id")
        .distinct()
    )

    shared_count = F.col("shared")
    sizes = (F.array_size("items"), F.array_size("other_items"))
    return (
        candidates.join(sets, "id")
        .join(_with_other_prefix(sets, "id", "items"), "other_id")
        .withColumn("shared", F.array_size(F.array_intersect("items", "other_items")))
        .filter(meets_threshold(shared_count, *sizes))
        .select(
            F.least("items", "other_items").alias("lesser"),
            F.greatest("items", "other_items").alias("greater"),
            shared_count,
            (shared_count / (sum(sizes) - shared_count)).alias("similarity"),
        )
    )
