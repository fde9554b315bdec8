"""Test daily API fetches. The service is stubbed with local files or mock responses."""

import io
import urllib.request
from datetime import date
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from railtally.operators.frames import create_literal_df
from railtally.schemas import RESPONSE_SCHEMA
from railtally.sources.days import DayRange
from railtally.sources.service import (
    Client,
    build_daily_requests,
    fetch,
    from_recording,
)
from tests.compare import assert_rows

TWO_DAYS = DayRange.parse("2023-12-31", "2024-01-01")
FAST_RETRY_OPTIONS = {"attempts": 2, "pause_seconds": 0}


def build_endpoint_requests(spark, *endpoints, days=TWO_DAYS):
    feeds = [
        {"feed_id": feed_id, "endpoint": url} for feed_id, url in enumerate(endpoints)
    ]
    return build_daily_requests(
        create_literal_df(spark, feeds, "feed_id bigint, endpoint string"), days
    )


def test_each_date_is_appended_or_substituted_into_url_and_fetched_once(
    spark, tmp_path
):
    filenames = ["2023-12-31", "2024-01-01", "2023-12-31.json", "2024-01-01.json"]
    for page in filenames:
        (tmp_path / page).write_text(f'["ä {page}"]', "utf-8")
    base_url = tmp_path.as_uri()
    responses_df = fetch(
        build_endpoint_requests(spark, f"{base_url}/", f"{base_url}/{{date}}.json"),
        connections=2,
    )
    for page in filenames:
        (tmp_path / page).write_text("changed since")

    assert responses_df.columns == RESPONSE_SCHEMA.names
    assert responses_df.select("fetch_id").distinct().count() == 4
    assert_rows(
        responses_df.select("feed_id", "departure_date", "http_status", "body"),
        [
            (n // 2, date.fromisoformat(page[:10]), 200, f'["ä {page}"]')
            for n, page in enumerate(filenames)
        ],
    )


def test_failed_request_raises_unless_fail_on_error_is_disabled(spark, tmp_path):
    (tmp_path / "2023-12-31").write_text("[]")
    requests_df = build_endpoint_requests(spark, f"{tmp_path.as_uri()}/2023-12-31")
    with pytest.raises(PythonException, match="2024-01-01 failed"):
        fetch(requests_df, Client(**FAST_RETRY_OPTIONS), connections=1)
    responses_df = fetch(
        requests_df, Client(fail_on_error=False, **FAST_RETRY_OPTIONS), connections=1
    )
    assert_rows(responses_df.select("http_status", "body"), [(200, "[]"), (None, None)])


def test_fetch_requires_bounded_date_range(spark):
    with pytest.raises(ValueError, match="start and an end"):
        build_endpoint_requests(spark, "file:///", days=DayRange.parse("2023-12-31"))


@pytest.mark.parametrize(("status", "attempts"), [(503, 2), (404, 1)])
def test_retries_only_transient_errors(monkeypatch, status, attempts):
    sent_requests = []

    def failing_urlopen(request, timeout):
        sent_requests.append(
            (request.get_method(), request.get_header("Accept"), request.data)
        )
        raise HTTPError(request.full_url, status, "refused", {}, io.BytesIO(b"no"))

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    client = Client(
        "POST", {"Accept": "application/json"}, body="ä", **FAST_RETRY_OPTIONS
    )
    with pytest.raises(ConnectionError, match=str(status)):
        client.ask({"url": "https://timetables.example/2023-05-01"})
    assert sent_requests == [("POST", "application/json", "ä".encode())] * attempts
