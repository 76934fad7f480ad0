"""The model client interface, and a client for services that accept JSON over HTTPS.

A client is any callable that takes a `Request` and returns the response body as text. It raises on failure.
Jobs take a client *factory* and call it once per task, so connections and credentials are initialized on the
executors and never appear in a query plan.
"""

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from http import HTTPStatus
from typing import NamedTuple


class Request(NamedTuple):
    """The request for one batch: the JSON `body` and the ids and texts it was built from."""

    batch_no: int
    review_ids: list[str]
    texts: list[str]
    body: str


Client = Callable[[Request], str]
ClientFactory = Callable[[], Client]


class CredentialsError(Exception):
    """Credentials are missing or were rejected. This is not retryable, so the job fails."""


class ServiceError(Exception):
    """The service returned an error status. The call may be retried."""

    def __init__(self, status: int) -> None:
        super().__init__(status)
        self.status = int(status)

    @property
    def refuses_credentials(self) -> bool:
        """Whether the status indicates an authentication or authorization failure."""
        return self.status in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN)


class HttpClient:
    """Posts each request to `url`, setting `key_header` to the API key in the environment variable `key_variable`."""

    def __init__(
        self,
        url: str,
        key_variable: str,
        key_header: str = "Authorization",
        headers: Mapping[str, str] | None = None,
        timeout_seconds: float = 60,
    ) -> None:
        self._key = os.environ.get(key_variable)
        if not self._key:
            raise CredentialsError(
                f"The environment variable {key_variable} is not set on this executor."
            )
        self._url = url
        self._key_header = key_header
        self._timeout = timeout_seconds
        self._headers = {"Content-Type": "application/json", **(headers or {})}

    def __call__(self, request: Request) -> str:
        http_request = urllib.request.Request(
            self._url, request.body.encode(), self._headers
        )
        http_request.add_unredirected_header(self._key_header, self._key)
        try:
            with urllib.request.urlopen(
                http_request, timeout=self._timeout
            ) as response:
                return response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            raise ServiceError(error.code) from None


class OutageDrillClient:
    """Fake client for testing retries. Echoes each batch's ids and injects transient and permanent failures."""

    def __init__(self, fail_once_every: int = 7, fail_always_every: int = 50) -> None:
        self._once = fail_once_every
        self._always = fail_always_every
        self._previous_batch: int | None = None

    def __call__(self, request: Request) -> str:
        is_retry, self._previous_batch = (
            request.batch_no == self._previous_batch,
            request.batch_no,
        )
        if request.batch_no % self._always == 0 or (
            request.batch_no % self._once == 0 and not is_retry
        ):
            raise ServiceError(HTTPStatus.SERVICE_UNAVAILABLE)
        return ",".join(request.review_ids)
