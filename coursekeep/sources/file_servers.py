"""Report downloads from the servers configured in ``file_servers``.

An address is either ``sftp://user@host[:port]``, which requires paramiko on the executors, or the
URI of a vendor's delivery directory or bucket on a file system that Arrow supports.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame

from coursekeep.session import ship_modules_with_tasks
from coursekeep.sources.remote import (
    MAX_RETRIES,
    TIMEOUT_SECONDS,
    Session,
    execute_requests,
)

_RESPONSE_SCHEMA = """error_kind STRING, remote_path STRING, file_name STRING, file_size BIGINT,
    modified_at TIMESTAMP_NTZ, raw_payload BINARY"""


class DownloadedFile(NamedTuple):
    """File content with the server-reported size and modification time (epoch seconds)."""

    content: bytes
    size: int | None
    modified: float | None


Reader = Callable[[str], DownloadedFile]


class FileSession(Session):
    """A download session that reuses one connection and reconnects if it is lost."""

    def __init__(self, account: dict) -> None:
        super().__init__(account)
        self._connection = ExitStack()
        self._read: Reader | None = None
        # Don't reconnect to a server that is untrusted or has rejected the login.
        self._is_refused = False

    def attempts(self, request: dict) -> Iterator[dict]:
        for retries in range(MAX_RETRIES + 1):
            if retries:
                self.back_off(retries - 1)
            response = self._attempt(request["requested_path"])
            yield response
            if response["error_kind"] not in ("timeout", "connection_lost"):
                return
            self.close()

    def connect(self) -> AbstractContextManager[Reader]:
        address = self.account["address"] or ""
        if not address.startswith("sftp://"):
            return _open_folder(address)
        password = self.filled(self.account["password"])
        return _open_sftp(address, password, self.account["known_hosts"])

    def close(self) -> None:
        self._read = None
        self._connection.close()

    def _attempt(self, path: str) -> dict:
        try:
            content, size, modified = self._reader()(path)
        except FileNotFoundError:
            return {"error_kind": "not_found"}
        except PermissionError:
            return {"error_kind": "permission_denied"}
        except TimeoutError:
            return {"error_kind": "timeout"}
        except (OSError, EOFError):
            return {"error_kind": "connection_lost"}
        return {
            "error_kind": None,
            "remote_path": path,
            "file_name": posixpath.basename(path),
            "file_size": size,
            "modified_at": (
                None if modified is None else datetime.fromtimestamp(modified, UTC)
            ),
            "raw_payload": content,
        }

    def _reader(self) -> Reader:
        if self._read is None and not self._is_refused:
            try:
                self._read = self._connection.enter_context(self.connect())
            except (PermissionError, FileNotFoundError, LookupError, ValueError):
                self._is_refused = True
        if self._is_refused:
            raise PermissionError(
                "No verified session can be opened with these settings"
            )
        return self._read


def download_files(
    requests: DataFrame, open_session: Callable[[dict], FileSession] = FileSession
) -> DataFrame:
    """Download each ``requested_path`` and return all attempts; see ``remote.execute_requests``."""
    ship_modules_with_tasks(__name__)
    return execute_requests(
        requests, "requested_path", "requested_path", open_session, _RESPONSE_SCHEMA
    )


@contextmanager
def _open_folder(address: str) -> Iterator[Reader]:
    file_system, root = fs.FileSystem.from_uri(address)

    def read(path: str) -> DownloadedFile:
        info = file_system.get_file_info(
            root + posixpath.normpath("/" + path.lstrip("/"))
        )
        if not info.is_file:
            raise FileNotFoundError(path)
        with file_system.open_input_file(info.path) as file:
            return DownloadedFile(
                file.read(), info.size, info.mtime and info.mtime.timestamp()
            )

    yield read


class _RejectUnknownHostPolicy:
    def missing_host_key(self, _client: object, hostname: str, _key: object) -> None:
        raise PermissionError(f"{hostname} is not among the known hosts")


@contextmanager
def _open_sftp(
    address: str, password: str, known_hosts: str | None
) -> Iterator[Reader]:
    """Open an SFTP session, verifying the host key against an OpenSSH known-hosts file."""
    try:
        import paramiko
    except ImportError as error:
        raise ImportError(
            "SFTP servers need coursekeep[sftp] on the executors"
        ) from error
    if not known_hosts:
        raise PermissionError("An SFTP server needs a known-hosts file")

    @contextmanager
    def translate_errors() -> Iterator[None]:
        try:
            yield
        except (
            paramiko.AuthenticationException,
            paramiko.BadHostKeyException,
        ) as error:
            raise PermissionError(type(error).__name__) from error
        except (paramiko.SSHException, paramiko.SFTPError) as error:
            raise ConnectionError(type(error).__name__) from error

    def read(path: str) -> DownloadedFile:
        with translate_errors(), sftp.open(path, "rb") as file:
            file_stat = file.stat()
            file.prefetch(file_stat.st_size or 0)
            return DownloadedFile(file.read(), file_stat.st_size, file_stat.st_mtime)

    server = urlsplit(address)
    with paramiko.SSHClient() as client:
        client.load_system_host_keys(known_hosts)
        client.set_missing_host_key_policy(_RejectUnknownHostPolicy())
        with translate_errors():
            client.connect(
                server.hostname,
                server.port or 22,
                unquote(server.username or ""),
                password,
                timeout=TIMEOUT_SECONDS,
                allow_agent=False,
                look_for_keys=False,
            )
            sftp = client.open_sftp()
        sftp.get_channel().settimeout(TIMEOUT_SECONDS)
        yield read
