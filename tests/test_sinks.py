"""Tests for the ranking sinks. The HTTP service and its errors are mocked, so no requests are sent."""

import io
import json
from urllib.error import HTTPError, URLError

import pytest

from groundswell import Folder
from groundswell.plans.states import format_ranking
from groundswell.sinks import service
from groundswell.sinks.rankings import Ranking, RankingFolderSink
from groundswell.sinks.service import HttpCache, RankingServiceSink


def ranking(as_of: int, *topics: str) -> Ranking:
    return Ranking(
        as_of,
        [
            {"rank": rank, "topic": topic, "trend": 9}
            for rank, topic in enumerate(topics, 1)
        ],
    )


def status(code: int) -> HTTPError:
    return HTTPError("https://cache.example", code, "", {}, None)


@pytest.fixture
def network(monkeypatch):
    """Mock the network, recording requests and retry delays and raising any queued ``errors`` in order."""

    class FakeNetwork:
        requests, waits, errors = [], [], []

    def fake_urlopen(request, timeout):
        FakeNetwork.requests.append(request)
        if FakeNetwork.errors:
            raise FakeNetwork.errors.pop(0)
        return io.BytesIO()

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    monkeypatch.setattr(service, "sleep", FakeNetwork.waits.append)
    return FakeNetwork


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_folder_sink_is_idempotent_and_returns_latest_ranking(
    folder, monkeypatch, through_hadoop
):
    if through_hadoop:
        monkeypatch.setattr(Folder, "_mounted", None)
    sink = RankingFolderSink(folder)
    assert sink.latest().collect() == []
    for update in (
        ranking(-5, "a"),
        ranking(900, "b"),
        ranking(900, "revised"),
        ranking(1000, "é\n🎲", ""),
    ):
        sink(update)
    assert sink.latest().collect() == [(1, "é\n🎲", 9), (2, "", 9)]
    sink(ranking(2000))
    assert sink.latest().collect() == []
    history = sink.history().orderBy("as_of", "rank").select("as_of", "topic").collect()
    assert history == [(-5, "a"), (900, "b"), (1000, "é\n🎲"), (1000, "")]


def test_service_sink_retries_same_key_with_exponential_backoff(network):
    network.errors += [URLError("refused"), status(503), status(429)]
    RankingServiceSink(HttpCache("https://cache.example/rankings/"))(ranking(1000, "a"))
    assert network.waits == [0.5, 1.0, 2.0]
    sent_requests = [(request.method, request.full_url) for request in network.requests]
    assert sent_requests == 4 * [
        ("PUT", "https://cache.example/rankings/000000000001000")
    ]
    assert Ranking(**json.loads(network.requests[-1].data)) == ranking(1000, "a")


@pytest.mark.parametrize(("code", "attempts"), [(403, 1), (500, 5)])
def test_service_sink_raises_on_non_retryable_error_or_exhausted_retries(
    network, code, attempts
):
    network.errors += 9 * [status(code)]
    with pytest.raises(HTTPError):
        RankingServiceSink(HttpCache("https://cache.example"))(ranking(0))
    assert len(network.requests) == attempts


def test_service_sink_is_idempotent(folder):
    sink = RankingServiceSink(RankingFolderSink(folder))
    sink(ranking(1000, "a"))
    sink(ranking(1000, "a"))
    assert RankingFolderSink(folder).history().collect() == [(1000, 1, "a", 9)]


def test_format_ranking_prints_saved_rankings_with_timestamp_headers(
    spark, small_dir, capsys
):
    runs = format_ranking(spark, small_dir).collect()
    stdout = capsys.readouterr().out
    assert runs and all(
        f"Time: {run.time_ms} ms\n{'-' * 43}\n{run.ranking}\n" in stdout for run in runs
    )
