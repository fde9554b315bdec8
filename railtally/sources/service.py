"""Fetch each day of a date range from a timetable service, sending requests from the executors."""

import http.client
import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.schemas import RESPONSE_SCHEMA
from railtally.sources.days import DayRange
from railtally.sources.responses import FEED_DAY, HTTP_OK, latest_responses
from railtally.sources.scratch import materialize, ship_library

_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)

# HTTP status and response body. Both are None if no response was received.
HttpResult = tuple[int | None, str | None]


def over_http(client: "Client", request: Mapping) -> HttpResult:
    """Send the request to its `url` over HTTP. This is the default transport."""
    body = client.body and client.body.encode(client.encoding)
    http_request = urllib.request.Request(
        request["url"], body, dict(client.headers), method=client.method
    )
    try:
        with urllib.request.urlopen(
            http_request, timeout=client.timeout_seconds
        ) as response:
            return response.status or HTTP_OK, response.read().decode(client.encoding)
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(client.encoding, errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def from_recording(client: "Client", request: Mapping) -> HttpResult:
    """Replay the response that `with_recorded_responses` attached to the request."""
    return request["http_status"], request["body"]


@dataclass(frozen=True)
class Client:
    """An HTTP client that retries timeouts and transient errors with exponential backoff.

    A final status other than 200, or a body that is not valid JSON, fails the job. If
    `fail_on_error` is false, the response is recorded as is instead.
    """

    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict)
    body: str | None = None
    encoding: str = "utf-8"
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 1
    fail_on_error: bool = True
    requests_per_task: int = 100
    transport: Callable[["Client", Mapping], HttpResult] = over_http

    def ask(self, request: Mapping) -> HttpResult:
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            status, body = self.transport(self, request)
            if status not in _RETRYABLE_STATUSES:
                break
        if self.fail_on_error and status != HTTP_OK:
            raise ConnectionError(
                f"{self.method} {request['url']} failed with status {status}"
            )
        if self.fail_on_error and not _is_json(body):
            raise ConnectionError(
                f"{self.method} {request['url']} did not answer with JSON"
            )
        return status, body


def build_daily_requests(feeds: DataFrame, days: DayRange) -> DataFrame:
    """Build one request `url` per feed (`feed_id`, `endpoint`) and day of a bounded range.

    The date replaces `{date}` in the endpoint. Otherwise it is appended, unless already present.
    """
    if not (days.start and days.end):
        raise ValueError("Fetching needs both a start and an end")
    endpoint = F.col("endpoint")
    day = F.col("departure_date").cast("string")
    url = (
        F.when(endpoint.contains("{date}"), F.replace(endpoint, F.lit("{date}"), day))
        .when(endpoint.contains(day), endpoint)
        .otherwise(F.concat(endpoint, day))
    )
    return feeds.withColumn("departure_date", days.each_day()).select(
        *FEED_DAY, url.alias("url")
    )


def with_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each request to the latest response for its feed and day, successful or not."""
    recorded = latest_responses(responses).select(*FEED_DAY, "http_status", "body")
    return requests.join(recorded, list(FEED_DAY), "left")


def fetch(
    requests: DataFrame, client: Client = Client(), connections: int | None = None
) -> DataFrame:
    """Send each request once and return the responses with `RESPONSE_SCHEMA`.

    Responses are checkpointed to the shared directory, so rereading them does not resend requests.
    Each task sends `client.requests_per_task` requests sequentially, and a task retry repeats only
    those. For a service with a connection limit, set `connections` to use that many longer tasks.
    """
    output_schema = StructType(
        [column for column in RESPONSE_SCHEMA if column.name != "fetch_id"]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["http_status"], row["body"] = client.ask(row)
                row["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

    ship_library(requests.sparkSession)
    num_partitions = connections or max(
        1, math.ceil(requests.count() / client.requests_per_task)
    )
    responses = (
        requests.repartition(num_partitions)
        .mapInArrow(fetch_partition, output_schema)
        .withColumn("fetch_id", F.xxhash64("feed_id", "departure_date", "fetched_at"))
    )
    return materialize(responses.select(*RESPONSE_SCHEMA.names))


def _is_json(text: str | None) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    try:
        json.loads(text or "", parse_int=str, parse_constant=reject_constant)
    except ValueError:
        return False
    return True
