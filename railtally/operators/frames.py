"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions.

    Spark pushes a filter below a projection by copying the projected expression into it, so a
    parse would run twice. It does not push a filter below a generator, even a single-row one.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    new_columns = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(new_columns)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable in any DataFrame."""
    return df.agg(aggregate).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_json_string(df: DataFrame, column: str) -> DataFrame:
    """Serialize a nested column as compact JSON, for consumers that only accept flat values."""
    return df.withColumn(column, F.to_json(column, {"ignoreNullFields": "true"}))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow so that no Python task runs."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)


def query_dataframe(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Run SQL on `df` without materializing it, using a temp view that is dropped afterwards."""
    df.createTempView(view_name)
    try:
        return df.sparkSession.sql(query)
    finally:
        df.sparkSession.catalog.dropTempView(view_name)
