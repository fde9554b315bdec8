"""Builders for small input tables. All trains, stations and responses are synthetic test data."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.sources import inputs

INPUTS = [value for value in vars(inputs).values() if isinstance(value, inputs.Input)]
STATION_IDS = {"KAJ": 1, "KUO": 2, "PSL": 3, "HKI": 4}
DAY = "2023-05-01"


def time_text(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def events(timetable: str, day: str = DAY) -> list[dict]:
    """Parse events from entries like `KAJ D 06:00 4`: station, type, UTC time and delay or `-`.

    Hours of 24 or more roll over to the next day.
    """
    rows = []
    for entry in filter(None, timetable.split(";")):
        station, event_type, time_str, delay = entry.split()
        hours, minutes = map(int, time_str.split(":"))
        scheduled = datetime.fromisoformat(day) + timedelta(
            hours=hours, minutes=minutes
        )
        is_measured = delay != "-"
        actual = scheduled + timedelta(minutes=int(delay) if is_measured else 0)
        rows.append(
            {
                "stationShortCode": None if station == "?" else station,
                "stationUICCode": STATION_IDS.get(station, 99),
                "type": {"A": "ARRIVAL", "D": "DEPARTURE"}[event_type],
                "trainStopping": True,
                "commercialStop": True,
                "scheduledTime": time_text(scheduled),
                "actualTime": time_text(actual) if is_measured else None,
                "differenceInMinutes": int(delay) if is_measured else None,
                "causes": [],
            }
        )
    return rows


def run(
    train_number: int | None, timetable: str = "", day: str = DAY, **fields
) -> dict:
    return {
        "trainNumber": train_number,
        "departureDate": day,
        "operatorUICCode": 10,
        "operatorShortCode": "op",
        "trainCategory": "Long-distance",
        "version": 1,
        "timetableType": "REGULAR",
        "timeTableRows": events(timetable, day),
        **fields,
    }


def changed(row, **fields_by_position):
    """Update a run's event fields in place by position, e.g. `type={0: None}`, and return it."""
    for name, values in fields_by_position.items():
        for position, value in values.items():
            row["timeTableRows"][position][name] = value
    return row


def make_response(
    fetch_id: int, body: list | str | None, day: str = DAY, feed: int = 1, **fields
) -> dict:
    """Build a successful response whose `fetched_at` increases with `fetch_id`."""
    return {
        "fetch_id": fetch_id,
        "feed_id": feed,
        "departure_date": date.fromisoformat(day),
        "fetched_at": datetime(2024, 2, 1) + timedelta(minutes=fetch_id),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **fields,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.RUN_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.RESPONSE_SCHEMA)


def add_file(data_dir: Path, table: inputs.Input, rows: Iterable[dict]) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, table.schema),
        table_dir / f"part-{part_number:03}.parquet",
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables and return the data directory. Omitted tables are written empty."""
    for table in INPUTS:
        rows = tables.get(table.name, [])
        for part in (rows[::2], rows[1::2]):
            add_file(data_dir, table, part)
    return str(data_dir)
