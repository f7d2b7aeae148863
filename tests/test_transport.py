"""Tests for the HTTP transport using mocked responses. No network connections are made."""

from __future__ import annotations

import io
import json
import pickle
import time
import urllib.request
import urllib.response
from email.message import Message

import pytest

from cartferry import HeaderFile, HttpTransport
from cartferry.delivery.transport import Reply, Request

REQUEST = Request("order", "N1", 1, 0, "post", "/orders.json", '{"order":{"note":"é"}}')
BASE_URL = "https://target.example/admin/"


@pytest.fixture
def answering(monkeypatch):
    """Mock HTTPS with a sequence of (status, headers); return the recorded requests and delays."""

    def mock_responses(*responses):
        requests = []
        delays = []
        pending_responses = list(responses)

        def https_open(_, request):
            requests.append(request)
            status, header_fields = pending_responses.pop(0)
            headers = Message()
            for name, value in header_fields.items():
                headers[name] = value
            response = urllib.response.addinfourl(
                io.BytesIO(b"{}"), headers, request.full_url, status
            )
            response.msg = ""
            return response

        monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", https_open)
        monkeypatch.setattr(time, "sleep", delays.append)
        return requests, delays

    return mock_responses


def test_request_includes_body_credentials_and_idempotency_key(answering, tmp_path):
    # Dummy token.
    (tmp_path / "headers.json").write_text(
        json.dumps({"Authorization": "Bearer not-a-real-one"})
    )
    transport = HttpTransport(BASE_URL, HeaderFile(str(tmp_path / "headers.json")))
    assert b"not-a-real-one" not in pickle.dumps(transport)

    requests, _ = answering((422, {}))
    assert transport(REQUEST) == Reply(422, "{}")
    (request,) = requests
    assert (request.method, request.full_url) == (
        "POST",
        "https://target.example/admin/orders.json",
    )
    assert request.data.decode() == REQUEST.body
    assert request.headers["Authorization"] == "Bearer not-a-real-one"
    assert request.headers["Idempotency-key"] == REQUEST.idempotency_key
    assert REQUEST.idempotency_key != REQUEST._replace(attempt=2).idempotency_key


def test_requests_respect_retry_after_and_rate_limit(answering):
    _, delays = answering((429, {"Retry-After": "30"}), (429, {}), (201, {}), (500, {}))
    transport = HttpTransport(BASE_URL, calls_per_second=0.1)
    assert [transport(REQUEST).status, transport(REQUEST).status] == [201, 500]
    assert delays == pytest.approx([0, 30, 2, 10], abs=1)


def test_returns_429_when_throttle_retries_are_exhausted(answering):
    requests, _ = answering(*[(429, {})] * 3)
    assert HttpTransport(BASE_URL, throttle_retries=2)(REQUEST).status == 429
    assert len(requests) == 3


def test_redirects_are_not_followed(answering):
    answering((302, {"Location": "https://elsewhere.example/"}))
    assert HttpTransport(BASE_URL)(REQUEST).status == 302


@pytest.mark.parametrize("limit", ["calls_per_second", "senders", "wave_size"])
def test_rejects_zero_throughput_limits(limit):
    with pytest.raises(ValueError, match="positive"):
        HttpTransport(BASE_URL, **{limit: 0})


# The username and password are dummy values.
@pytest.mark.parametrize(
    "url", ["http://target.example", "https://made:up@target.example"]
)
def test_rejects_urls_that_would_expose_credentials(url):
    with pytest.raises(ValueError, match="https address"):
        HttpTransport(url)
