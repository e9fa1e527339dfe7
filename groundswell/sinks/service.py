"""Publish rankings to a caching service for downstream consumers.

Each ranking has a unique key, so writes are idempotent. Keys sort in refresh order, so a late retry
cannot roll back a service that serves its largest key.
"""

import logging
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from groundswell.sinks.rankings import Ranking

log = logging.getLogger(__name__)

# Retryable HTTP statuses in addition to 5xx: Request Timeout and Too Many Requests.
_RETRY_STATUSES = (408, 429)


class Cache(Protocol):
    """A key-value store for JSON documents. Writing an existing key must be a no-op."""

    def put(self, key: str, document: str) -> None:
        """Store the document, raising ``OSError`` on failure."""


@dataclass(frozen=True)
class HttpCache:
    """A client for a caching service that accepts ``PUT <url>/<key>``."""

    url: str
    timeout_seconds: float = 10.0

    def put(self, key: str, document: str) -> None:
        """Send the document in an HTTP PUT request."""
        headers = {"Content-Type": "application/json", "Idempotency-Key": key}
        request = Request(
            f"{self.url.rstrip('/')}/{key}", document.encode(), headers, method="PUT"
        )
        urlopen(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class RankingServiceSink:
    """A sink that sends each ranking to a cache, retrying with exponential backoff.

    If an error is not retryable or retries are exhausted, the micro-batch fails before it is
    committed. The job resends the same ranking on restart, giving at-least-once delivery.
    """

    cache: Cache
    attempts: int = 5
    first_wait_seconds: float = 0.5

    def __call__(self, ranking: Ranking) -> None:
        key, document = ranking.key, ranking.document
        for attempt in range(self.attempts - 1):
            try:
                return self.cache.put(key, document)
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code not in _RETRY_STATUSES
                ):
                    raise
                log.warning(
                    "ranking %s was not delivered and will be sent again: %s",
                    key,
                    error,
                )
                sleep(self.first_wait_seconds * 2**attempt)
        return self.cache.put(key, document)
