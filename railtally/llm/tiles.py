"""Partition an all-pairs comparison of two large datasets into tiles that each fit in one task.

Both sides are hash-partitioned into blocks. A row is assigned to one block on its own side
(`hash_to_block`) and replicated to every block of the other (`explode_block_ids`), so each pair
falls in exactly one tile without ever being materialized as a DataFrame row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.columns import ColumnOrName, as_column


def block_count(size: ColumnOrName, block_size: int) -> Column:
    return F.ceil(as_column(size) / block_size)


def hash_to_block(key: ColumnOrName, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), n_blocks)


def explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
