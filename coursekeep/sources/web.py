"""Send page requests to the vendor HTTP APIs configured in ``api_endpoints``."""

from __future__ import annotations

import base64
import json
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import (
    HTTPHandler,
    HTTPSHandler,
    OpenerDirector,
    ProxyHandler,
    Request,
)

from pyspark.sql import DataFrame

from coursekeep.session import ship_modules_with_tasks
from coursekeep.sources.remote import (
    MAX_RETRIES,
    TIMEOUT_SECONDS,
    Session,
    execute_requests,
)

# A long wait would block other accounts in the same task. If Retry-After exceeds this limit, the
# account's remaining requests are deferred to the next run.
MAX_RETRY_AFTER_SECONDS = 900

_RESPONSE_SCHEMA = """http_status INT, error_kind STRING, error_text STRING, raw_payload BINARY,
    retry_after DOUBLE"""


@dataclass(frozen=True)
class Reply:
    """The result of one HTTP request. ``error_text`` never includes server-supplied text."""

    http_status: int | None = None
    raw_payload: bytes | None = None
    error_kind: str | None = None
    error_text: str | None = None
    retry_after: float | None = None

    @property
    def defers_account(self) -> bool:
        return (self.retry_after or 0) > MAX_RETRY_AFTER_SECONDS

    @property
    def is_transient(self) -> bool:
        if self.defers_account:
            return False
        status = self.http_status or 0
        return (
            status == 429 or status >= 500 or self.error_kind in ("timeout", "network")
        )


class WebSession(Session):
    """An HTTP session that shares an access token across requests and retries transient failures.

    A 401 triggers at most one token refresh per request. A request with an ``only_after`` pattern
    is skipped unless the previous response's payload matches it.
    """

    def __init__(self, account: dict) -> None:
        super().__init__(account)
        self._token: str | None = None
        # Cache permanent auth failures: resending rejected credentials could lock the account.
        self._refusal: Reply | None = None
        self._opener: OpenerDirector | None = None
        self._last_payload: bytes | None = None
        self._is_deferred = False

    def attempts(self, request: dict) -> Iterator[dict]:
        previous_payload, self._last_payload = self._last_payload or b"", None
        if self._is_deferred or not re.search(
            request.get("only_after", "").encode(), previous_payload
        ):
            return
        retry_count, can_refresh_token = 0, True
        while True:
            response = self._attempt(request)
            self._last_payload, self._is_deferred = (
                response.raw_payload,
                response.defers_account,
            )
            yield asdict(response)
            if response.http_status == 401 and self._token and can_refresh_token:
                self._token, can_refresh_token = None, False
            elif response.is_transient and retry_count < MAX_RETRIES:
                if response.retry_after is None:
                    self.back_off(retry_count)
                else:
                    self.pause(response.retry_after)
                retry_count += 1
            else:
                return

    def exchange(self, request: Request) -> Reply:
        """Send one request. Redirects are not followed, to avoid leaking credentials."""
        if request.type not in ("http", "https"):
            raise ValueError("Not an HTTP address")
        if self._opener is None:
            self._opener = OpenerDirector()
            for handler in (ProxyHandler(), HTTPHandler(), HTTPSHandler()):
                self._opener.add_handler(handler)
        with self._opener.open(request, timeout=TIMEOUT_SECONDS) as response:
            if 200 <= response.status <= 299:
                return Reply(response.status, response.read())
            delay = parse_retry_after(response.headers.get("Retry-After", ""))
            return Reply(
                response.status, error_text=f"HTTP {response.status}", retry_after=delay
            )

    def _attempt(self, request: dict) -> Reply:
        try:
            auth_failure = self._sign_in()
            return auth_failure or self.exchange(
                Request(self._url(request), headers=self._headers())
            )
        except (OSError, HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            kind = "timeout" if timed_out else "network"
            return Reply(error_kind=kind, error_text=type(error).__name__)
        except (LookupError, ValueError) as error:
            return Reply(
                error_kind="other", error_text=f"bad endpoint: {type(error).__name__}"
            )

    def _url(self, request: dict) -> str:
        template = dict(self.account["urls"] or ())[request["data_domain"]]
        url = self.filled(
            template, course_id=quote(request["course_id"] or "", safe="")
        )
        parameters = {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in json.loads(request["request_parameters"]).items()
        }
        separator = "&" if urlsplit(url).query else "?"
        return url + separator + urlencode(parameters) if parameters else url

    def _headers(self) -> dict[str, str]:
        return {"Accept": "application/json"} | {
            name: self.filled(value, token=self._token)
            for name, value in self.account["headers"] or ()
            if value and (self._token or "{token}" not in value)
        }

    def _sign_in(self) -> Reply | None:
        """Fetch an access token if needed. Return the error response if authentication fails."""
        if self._token or self._refusal or not self.account["token_url"]:
            return self._refusal
        response = self.exchange(self._token_request())
        if response.raw_payload is not None:
            self._token = extract_token(response.raw_payload)
            if self._token:
                return None
            response = Reply(error_kind="other", error_text="no token in the reply")
        auth_failure = replace(
            response, error_text=f"sign-in failed: {response.error_text}"
        )
        self._refusal = None if auth_failure.is_transient else auth_failure
        return auth_failure

    def _token_request(self) -> Request:
        fields = {
            name: self.filled(value)
            for name, value in self.account["token_fields"] or ()
        }
        headers, body = self._headers(), urlencode(fields)
        if self.account["token_as_json"]:
            headers["Content-Type"], body = "application/json", json.dumps(fields)
        if login := self.account["token_login"]:
            encoded = base64.b64encode(self.filled(login).encode()).decode()
            headers["Authorization"] = f"Basic {encoded}"
        return Request(self.account["token_url"], body.encode(), headers)


def send_requests(
    requests: DataFrame, open_session: Callable[[dict], WebSession] = WebSession
) -> DataFrame:
    """Send the requests of each ``pull`` in ``place`` order and return one row per attempt.

    See ``remote.execute_requests``.
    """
    ship_modules_with_tasks(__name__)
    return execute_requests(requests, "pull", "place", open_session, _RESPONSE_SCHEMA)


def extract_token(payload: bytes) -> str | None:
    """Extract the access token from a plain text, JSON string or JSON object payload."""
    text = payload.decode(errors="replace").strip()
    try:
        parsed = json.loads(text) if text.startswith(("{", "[", '"')) else text
    except ValueError:
        return None
    match parsed:
        case str(token) | {"access_token": str(token)} | {"token": str(token)}:
            return token.strip() or None
    return None


def parse_retry_after(retry_after: str) -> float | None:
    """Parse a Retry-After header (seconds or a date) into a delay in seconds, or None if invalid."""
    if retry_after.strip().replace(".", "", 1).isdecimal():
        return float(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(mktime_tz(retry_at) - time.time(), 0) if retry_at else None
