"""Helpers for comparing results regardless of row order."""

import json
import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from coursekeep.equivalent_sql import get_sql_statements
from coursekeep.sources.lake import Lake
from tests import brute_force
from tests.brute_force.tables import Tables
from tests.inputs import SAMPLE_TABLES


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    return sorted((row[0] if len(columns) == 1 else row for row in rows), key=repr)


def _normalize_value(value, name=None):
    if name in ("value_json", "record_json") and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item, key)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.12e}" if isinstance(value, float) else repr(value)


def assert_same_rows(actual, expected):
    """Assert that values, types, column names and column order match, ignoring row order."""
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}\n"
        f"{len(missing)} lacking rows, such as {missing[:2]}"
    )


def has_expected_rows(job_name):
    return (
        job_name in get_sql_statements()
        or brute_force.find_reference_job(job_name) is not None
    )


def compute_expected_rows(job_name, tables: Tables):
    """Compute a job's expected rows from its equivalent SQL, or else its Python reference."""
    if job_name not in get_sql_statements():
        return list(brute_force.find_reference_job(job_name)(tables))
    with duckdb.connect() as connection:
        for name in SAMPLE_TABLES:
            connection.read_parquet(f"{tables.folder}/{name}.parquet").create_view(name)
        result = connection.execute(get_sql_statements()[job_name])
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def read_lake_contents(spark, lake_dir):
    """Read each lake table as a sorted list of JSON strings, keyed by table name."""
    lake = Lake(spark, str(lake_dir))
    return {
        name: values(lake.read(name), "to_json(struct(*))") for name in lake.table_names
    }


@contextmanager
def left_alone(spark, lake_dir, partition):
    """Assert that the block neither reads nor overwrites the given partition in any table."""

    def get_partition_dirs():
        lake = Lake(spark, lake_dir)
        data_dirs = (path for name in lake.table_names for path in lake.folders(name))
        return {path for path in data_dirs if f"{partition}/" in f"{path}/"}

    original_dirs = get_partition_dirs()
    contents = {
        file: file.read_bytes()
        for path in original_dirs
        for file in Path(path).glob("part-*")
    }
    assert contents
    for file in contents:
        file.write_bytes(b"made unreadable by the test")
    yield
    for file, content in contents.items():
        file.write_bytes(content)
    assert get_partition_dirs() == original_dirs


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the condition never held"
        time.sleep(0.2)
