"""Offline tests for file server sessions. The hosts and password are fake."""

import sys
from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest

from coursekeep.sources.file_servers import FileSession

SFTP = dict(
    address="sftp://me@files.invalid:2222", password="{0}", known_hosts="/keys/hosts"
)


@pytest.fixture
def paramiko(monkeypatch):
    """Mock paramiko with a server that returns the same file for every path."""
    module = MagicMock()
    module.SSHException, module.SFTPError = (
        type("Error", (Exception,), {}) for _ in range(2)
    )
    for name in ("AuthenticationException", "BadHostKeyException"):
        setattr(module, name, type(name, (module.SSHException,), {}))
    module.client = module.SSHClient().__enter__()
    module.file = module.client.open_sftp().open().__enter__()
    module.file.stat.return_value = MagicMock(st_size=3, st_mtime=86_400)
    module.file.read.return_value = b"a,b"
    monkeypatch.setitem(sys.modules, "paramiko", module)
    monkeypatch.setattr(FileSession, "pause", lambda *_: None)
    return module


def collect_error_kinds(settings, *paths):
    session = FileSession({"secrets": ["made-up"], **settings})
    return [
        [a["error_kind"] for a in session.attempts({"requested_path": p})]
        for p in paths
    ]


def test_connection_is_reused_across_files(paramiko):
    session = FileSession({"secrets": ["made-up"], **SFTP})
    for path in ("/out/a.csv", "/out/b.csv"):
        (attempt,) = session.attempts({"requested_path": path})

    assert (attempt["file_name"], attempt["file_size"], attempt["raw_payload"]) == (
        "b.csv",
        3,
        b"a,b",
    )
    assert attempt["modified_at"] == datetime(1970, 1, 2, tzinfo=UTC)
    paramiko.client.load_system_host_keys.assert_called_once_with("/keys/hosts")
    (connect_call,) = paramiko.client.connect.call_args_list
    assert connect_call.args == ("files.invalid", 2222, "me", "made-up")


def test_reconnects_after_connection_loss(paramiko):
    read_results = [
        paramiko.SSHException(),
        TimeoutError(),
        b"a,b",
        FileNotFoundError(),
        *[EOFError()] * 9,
    ]
    paramiko.file.read.side_effect = read_results

    assert collect_error_kinds(SFTP, "/a", "/b", "/c") == [
        ["connection_lost", "timeout", None],
        ["not_found"],
        ["connection_lost"] * 4,
    ]
    assert paramiko.client.connect.call_count == 6


@pytest.mark.parametrize(
    "refusal", ["AuthenticationException", "BadHostKeyException", "unknown"]
)
def test_auth_and_host_key_failures_are_not_retried(paramiko, refusal):
    def simulate_unknown_host(*_args, **_kwargs):
        (policy,) = paramiko.client.set_missing_host_key_policy.call_args.args
        policy.missing_host_key(paramiko.client, "files.invalid", "key")

    failure = (
        simulate_unknown_host if refusal == "unknown" else getattr(paramiko, refusal)
    )
    paramiko.client.connect.side_effect = failure

    assert collect_error_kinds(SFTP, "/a", "/b") == [["permission_denied"]] * 2
    assert paramiko.client.connect.call_count == 1


def test_no_password_is_sent_without_known_hosts(paramiko):
    assert collect_error_kinds(SFTP | {"known_hosts": None}, "/a") == [
        ["permission_denied"]
    ]
    paramiko.client.connect.assert_not_called()


def test_local_directory_source_blocks_path_traversal(tmp_path):
    (tmp_path / "delivered").mkdir()
    for name in ("delivered/a.csv", "outside.csv"):
        (tmp_path / name).write_text("a,b")

    error_kinds = collect_error_kinds(
        {"address": str(tmp_path / "delivered")}, "/a.csv", "a.csv", "../outside.csv"
    )
    assert error_kinds == [[None], [None], ["not_found"]]
