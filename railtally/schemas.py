"""Schemas for all input data. Every field is nullable."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schemas of the timetable feed's nested JSON: runs contain events, and events contain causes.
CAUSE_SCHEMA = _struct(
    passengerTerm=_struct(fi=_STRING, en=_STRING, sv=_STRING),
    categoryCode=_STRING,
    categoryName=_STRING,
    validFrom=_STRING,
    validTo=_STRING,
    id=_INT,
    detailedCategoryCode=_STRING,
    detailedCategoryName=_STRING,
    thirdCategoryCode=_STRING,
    thirdCategoryName=_STRING,
    description=_STRING,
    categoryCodeId=_INT,
    detailedCategoryCodeId=_INT,
    thirdCategoryCodeId=_INT,
)

EVENT_SCHEMA = _struct(
    stationShortCode=_STRING,
    stationUICCode=_INT,
    countryCode=_STRING,
    type=_STRING,
    trainStopping=_BOOLEAN,
    commercialStop=_BOOLEAN,
    commercialTrack=_STRING,
    cancelled=_BOOLEAN,
    scheduledTime=_STRING,
    liveEstimateTime=_STRING,
    estimateSource=_STRING,
    unknownDelay=_BOOLEAN,
    actualTime=_STRING,
    differenceInMinutes=_LONG,
    causes=ArrayType(CAUSE_SCHEMA),
    trainReady=_struct(source=_STRING, accepted=_BOOLEAN, timestamp=_STRING),
)

RUN_SCHEMA = _struct(
    trainNumber=_LONG,
    departureDate=_STRING,
    operatorUICCode=_INT,
    operatorShortCode=_STRING,
    trainType=_STRING,
    trainCategory=_STRING,
    commuterLineID=_STRING,
    runningCurrently=_BOOLEAN,
    cancelled=_BOOLEAN,
    version=_LONG,
    timetableType=_STRING,
    timetableAcceptanceDate=_STRING,
    timeTableRows=ArrayType(EVENT_SCHEMA),
)


def extend_run_schema(
    run_fields: Mapping[str, DataType], event_fields: Mapping[str, DataType]
) -> StructType:
    """Return the run schema with the given run and event fields added or overridden."""

    def merge_fields(
        schema: StructType, overrides: Mapping[str, DataType]
    ) -> StructType:
        return _struct(
            **{**{field.name: field.dataType for field in schema}, **overrides}
        )

    return merge_fields(
        RUN_SCHEMA,
        {
            "timeTableRows": ArrayType(merge_fields(EVENT_SCHEMA, event_fields)),
            **run_fields,
        },
    )


RUN_UPDATE_SCHEMA = StructType(
    [*RUN_SCHEMA.fields, StructField("published_at", _TIMESTAMP_NTZ)]
)

RESPONSE_SCHEMA = _struct(
    fetch_id=_LONG,
    feed_id=_LONG,
    departure_date=DateType(),
    fetched_at=_TIMESTAMP_NTZ,
    http_status=_INT,
    body=_STRING,
)

STOP_REPORT_SCHEMA = _struct(
    report_id=_LONG,
    received_at=_TIMESTAMP_NTZ,
    trainNumber=_LONG,
    departureDate=_STRING,
    operatorUICCode=_INT,
    event_pos=_INT,
    stationShortCode=_STRING,
    type=_STRING,
    scheduledTime=_TIMESTAMP_NTZ,
    liveEstimateTime=_TIMESTAMP_NTZ,
    estimateSource=_STRING,
    actualTime=_TIMESTAMP_NTZ,
    differenceInMinutes=_LONG,
)

STATION_SCHEMA = _struct(
    stationShortCode=_STRING,
    stationUICCode=_LONG,
    stationName=_STRING,
    district=_STRING,
)

CAUSE_CODE_SCHEMA = _struct(
    cause_id=_LONG, thirdCategoryCode=_STRING, validFrom=_STRING, validTo=_STRING
)

CORRIDOR_SCHEMA = _struct(
    corridor_id=_LONG, origin=_STRING, destination=_STRING, category=_STRING
)
