"""Generate the data dictionary of the four core tables from their stored schemas and data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor
from railtally.models.tables import TABLE_LINEAGE
from railtally.operators.frames import union_all
from railtally.plans.build import get_table_checks
from railtally.quality.checks import TableChecks
from railtally.sources.warehouse import Table, Warehouse

DATA_DICTIONARY = Table(
    "docs",
    "data_dictionary",
    description="Each column of the core tables, and how full it is.",
)


def publish_dictionary(
    warehouse: Warehouse, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Write one row per column, with its type, descriptions, lineage, checks and null count.

    Each table is scanned once. Partition columns only describe storage layout and are excluded.
    """
    checks_by_table = get_table_checks(corridor)

    def profile_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        checks = checks_by_table[table]
        columns = [column for column in df.schema if column.name != table.partition]
        sources = sorted(
            checks_by_table[source].table_name for source in TABLE_LINEAGE[table]
        )
        description = warehouse.description_of(table)
        entries = (
            _build_dictionary_entry(column, position, description, sources, checks)
            for position, column in enumerate(columns, 1)
        )
        return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    return warehouse.replace(
        DATA_DICTIONARY, union_all(map(profile_table, checks_by_table)).repartition(1)
    )


def _build_dictionary_entry(
    column: StructField,
    position: int,
    table_description: str,
    sources: list[str],
    checks: TableChecks,
) -> Column:
    return F.struct(
        F.lit(checks.table_name).alias("table_name"),
        F.lit(column.name).alias("column_name"),
        F.lit(position).alias("position"),
        F.lit(column.dataType.simpleString()).alias("data_type"),
        F.lit(table_description).alias("table_description"),
        F.lit(column.metadata.get("comment"))
        .cast("string")
        .alias("column_description"),
        F.lit(sources).cast("array<string>").alias("built_from"),
        F.lit(checks.on(column.name)).cast("array<string>").alias("checks"),
        F.count("*").alias("row_count"),
        F.count_if(_is_null(column)).alias("null_count"),
    )


def _is_null(column: StructField) -> Column:
    """Return whether the column is null.

    For an array of structs, only one nested field is read, preferably an integer. The array of
    that field's values is null if and only if the full array is.
    """
    value = F.col(column.name)
    data_type = column.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        integer_fields = (
            field
            for field in data_type.elementType
            if isinstance(field.dataType, IntegralType)
        )
        value = value[next(integer_fields, data_type.elementType[0]).name]
    return value.isNull()
