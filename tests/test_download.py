"""API client tests using a fake service that runs inside Spark tasks; no socket is opened."""

import io
import json
import sys
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from curbline.jobs import download_pull, read_log, resume_downloads
from curbline.schema import TRIP_COLUMNS
from curbline.sources.api_client import DownloadError, TripApi, http_get, read_trips_api
from curbline.sources.api_log import (
    get_page_status,
    extract_page_trips,
    find_pages_to_refetch,
)
from tests.support import collect_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://trips.invalid/records.json"
TIMEOUT = "timeout"


@dataclass
class FakeTripApi:
    """Serves ``records`` numbered trips. Each page replays its ``failures`` first, one per call."""

    calls_folder: Path
    records: int
    failures: dict = field(default_factory=dict)
    expected_filter: str | None = None

    def api(self, **options) -> TripApi:
        return TripApi(URL, transport=self, backoff_seconds=0, **options)

    def calls(self) -> dict[int, int]:
        return {
            int(path.stem): path.stat().st_size
            for path in self.calls_folder.glob("*.calls")
        }

    def __call__(self, url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        assert query.get("$where") == self.expected_filter
        offset = int(query["$offset"])
        limit = int(query["$limit"])
        pending_failures = self.failures.get(offset, [])[self.calls().get(offset, 0) :]
        with open(self.calls_folder / f"{offset}.calls", "a") as call_log:
            call_log.write(".")
        if pending_failures and pending_failures[0] == TIMEOUT:
            raise TimeoutError
        trip_ids = range(offset, min(offset + limit, self.records))
        return (
            pending_failures[0]
            if pending_failures
            else (200, json.dumps([{"trip_id": str(n)} for n in trip_ids]))
        )


def collect_trip_ids(trips):
    return sorted(int(trip_id) for (trip_id,) in collect_rows(trips.select("trip_id")))


def test_page_url_includes_pagination_ordering_and_time_filter():
    api = TripApi(f"{URL}?city=1", between=(date(2024, 1, 1), "2024-01-31 23:59:59"))
    assert dict(parse_qsl(urlsplit(api.page_url(20, 10)).query)) == {
        "city": "1",
        "$limit": "10",
        "$offset": "20",
        "$order": "trip_start_timestamp,trip_id",
        "$where": "trip_start_timestamp between '2024-01-01T00:00:00' and '2024-01-31T23:59:59'",
    }


def test_http_errors_are_returned_with_their_body(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.headers, timeout) == (
            URL,
            {"Accept": "text/json"},
            5,
        )
        raise urllib.error.HTTPError(URL, 503, "busy", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(URL, {"Accept": "text/json"}, 5) == (503, "later")


def test_retries_transient_but_not_permanent_failures(tmp_path):
    transient_failures = [
        TIMEOUT,
        (503, "busy"),
        (429, "{}"),
        (200, '[{"cut'),
        (200, '{"error":true}'),
    ]
    api = FakeTripApi(tmp_path, 9, {0: transient_failures, 5: [(404, "gone")]}).api(
        max_attempts=9
    )
    assert [status for status, _ in api.attempts(0, 5)] == [
        None,
        503,
        429,
        200,
        200,
        200,
    ]
    assert list(api.attempts(5, 5)) == [(404, "gone")]


def test_reads_offset_range_without_duplicates_or_refetching(spark, tmp_path):
    service = FakeTripApi(tmp_path, 100, {13: [TIMEOUT]})
    trips = read_trips_api(spark, service.api(), limit=25, offset=3, page_size=10)
    assert trips.columns == list(TRIP_COLUMNS)
    assert collect_trip_ids(trips) == collect_trip_ids(trips) == list(range(3, 28))
    assert service.calls() == {3: 1, 13: 2, 23: 1}


def test_missing_page_raises_download_error(spark, tmp_path):
    api = FakeTripApi(tmp_path, 100, {10: [(500, "")] * 2}).api(max_attempts=2)
    with pytest.raises(DownloadError, match="1 pages"):
        read_trips_api(spark, api, limit=30, page_size=10)


def test_resumed_download_fetches_only_missing_pages(spark, tmp_path):
    service = FakeTripApi(tmp_path, 47, {10: [(503, "")] * 3})
    log_dir = str(tmp_path / "log")
    api = service.api(max_attempts=2)

    failed_pages = download_pull(
        spark, api, log_dir, pull_id=1, page_size=5, connections=3
    )
    assert collect_rows(failed_pages) == [(1, 10, 503)]
    initial_calls = service.calls()

    assert download_pull(
        spark, api, log_dir, pull_id=1, page_size=5, connections=3
    ).isEmpty()
    assert service.calls() == initial_calls | {10: 4}
    log = read_log(spark, log_dir)
    assert collect_trip_ids(extract_page_trips(log)) == list(range(47))
    assert find_pages_to_refetch(get_page_status(log)).isEmpty()
    assert log.select("response_id").distinct().count() == sum(service.calls().values())
    attempt_statuses = (
        log.filter("page_offset = 10").orderBy("response_id").select("http_status")
    )
    assert collect_rows(attempt_statuses) == [(503,), (503,), (503,), (200,)]


def test_resumed_pull_uses_original_filter_and_limit(spark, tmp_path):
    where = "trip_start_timestamp >= '2024-03-10T02:30:00'"
    service = FakeTripApi(tmp_path, 20, {7: [(404, "")]}, where)
    log_dir = str(tmp_path / "log")
    api = service.api(between=("2024-03-10 02:30", None))
    pull_options = {
        "pull_id": 1,
        "offset": 2,
        "limit": 13,
        "page_size": 5,
        "connections": 2,
    }
    assert collect_rows(download_pull(spark, api, log_dir, **pull_options)) == [
        (1, 7, 404)
    ]
    with pytest.raises(DownloadError, match="new id"):
        download_pull(spark, service.api(), log_dir, **pull_options)

    assert resume_downloads(
        spark, lambda _: service.api(), log_dir, connections=2
    ).isEmpty()
    assert collect_trip_ids(extract_page_trips(read_log(spark, log_dir))) == list(
        range(2, 15)
    )


def test_refetches_partially_written_batch(spark, tmp_path):
    api = FakeTripApi(tmp_path, 22).api()
    log_dir = tmp_path / "log"
    download_pull(spark, api, log_dir, pull_id=1, page_size=5, connections=6)
    last_batch_dir = max(log_dir.glob("wave-*"))
    for path in (
        last_batch_dir / "_SUCCESS",
        *sorted(last_batch_dir.glob("*.parquet"))[1:],
    ):
        path.unlink()
    assert collect_trip_ids(extract_page_trips(read_log(spark, log_dir))) == list(
        range(5)
    )

    download_pull(spark, api, log_dir, pull_id=1, page_size=5, connections=6)
    assert collect_trip_ids(extract_page_trips(read_log(spark, log_dir))) == list(
        range(22)
    )
