"""Transports for sending requests to the target. They run on executors and must be picklable."""

from __future__ import annotations

import hashlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame


class Request(NamedTuple):
    """A single API call. Step 0 creates the record and later steps are follow-up actions."""

    entity: str
    record_key: str
    attempt: int
    step: int
    method: str
    endpoint: str
    body: str | None

    @property
    def idempotency_key(self) -> str:
        """A hash of the request that is stable across resends, such as Spark task retries."""
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()


class Reply(NamedTuple):
    """The raw response from the target."""

    status: int | None
    body: str | None


# Read-only health check, independent of any record. A response means the target is available.
PROBE = Request("shop", "probe", 0, -1, "get", "/shop.json", None)


class Transport(ABC):
    """Base class for sending requests, with concurrency and batching settings.

    ``senders`` is the number of concurrent tasks; None lets Spark decide. Replies are persisted
    every ``wave_size`` records, which limits what is resent after a crash; None uses a single wave.
    Set ``has_effects`` to False only if the transport has no side effects. When a request gets no
    usable reply, ``probe`` is sent to distinguish a record-level failure from a target outage.
    """

    has_effects: bool = True
    senders: int | None = 4
    wave_size: int | None = 10_000
    probe: Request = PROBE

    @property
    @abstractmethod
    def target(self) -> str:
        """The identifier of the target shop. Target ids are valid only within that shop."""

    @abstractmethod
    def __call__(self, request: Request) -> Reply:
        """Send one request and wait for the reply."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Preprocess a wave before sending. Override if the transport needs a table lookup."""
        return requests


@dataclass(frozen=True)
class HeaderFile:
    """Loads authentication headers from a JSON object in a file mounted on every executor."""

    path: str

    def __call__(self) -> Mapping[str, str]:
        """Read the file on every call so a rotated secret takes effect during a long delivery."""
        return json.loads(Path(self.path).read_text(encoding="utf-8"))


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which could leak credentials to another host."""

    def redirect_request(self, *_):
        return None


@dataclass
class HttpTransport(Transport):
    """Sends JSON requests over HTTPS.

    ``credentials`` returns the authentication headers. It is called on the executors, so it can
    read a mounted secret there and keep it out of tables, query plans and logs. Each sender is
    rate limited to ``calls_per_second``, and backs off and retries on HTTP 429.
    """

    base_url: str
    credentials: Callable[[], Mapping[str, str]] = field(default=dict, repr=False)
    calls_per_second: float = 2.0
    senders: int = Transport.senders
    wave_size: int = Transport.wave_size
    throttle_retries: int = 5
    timeout_seconds: float = 60.0
    _opener: urllib.request.OpenerDirector | None = field(
        default=None, init=False, repr=False
    )
    _next_call: float = field(default=0.0, init=False, repr=False)

    def __post_init__(self) -> None:
        url = urllib.parse.urlsplit(self.base_url)
        if url.scheme != "https" or "@" in url.netloc:
            raise ValueError(
                "base_url must be an https address without user name or password"
            )
        if min(self.calls_per_second, self.senders, self.wave_size) <= 0:
            raise ValueError("calls_per_second, senders and wave_size must be positive")

    @property
    def target(self) -> str:
        """The target's hostname."""
        return urllib.parse.urlsplit(self.base_url).hostname

    def __call__(self, request: Request) -> Reply:
        """Send the request. Retry only if throttled, since the target has not processed it."""
        for attempt in range(self.throttle_retries + 1):
            time.sleep(max(0.0, self._next_call - time.monotonic()))
            self._next_call = time.monotonic() + 1 / self.calls_per_second
            with self._open(request) as response:
                reply = Reply(response.status, response.read().decode(errors="replace"))
                if reply.status != HTTPStatus.TOO_MANY_REQUESTS:
                    break
                backoff = _parse_seconds(
                    response.headers.get("Retry-After"), default=2.0**attempt
                )
                self._next_call = time.monotonic() + backoff
        return reply

    def _open(self, request: Request):
        self._opener = self._opener or urllib.request.build_opener(_NoRedirectHandler)
        http_request = urllib.request.Request(
            self.base_url.rstrip("/") + request.endpoint,
            data=None if request.body is None else request.body.encode(),
            headers={
                "Content-Type": "application/json",
                "Idempotency-Key": request.idempotency_key,
                **self.credentials(),
            },
            method=request.method.upper(),
        )
        try:
            return self._opener.open(http_request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


def _parse_seconds(header: str | None, default: float) -> float:
    try:
        return float(header)
    except (TypeError, ValueError):
        return default
