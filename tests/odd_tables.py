"""Build fuzzed input tables by randomly corrupting a small set of source tables.

All values here, including the secrets and the corrupted strings, are synthetic test data.
"""

import copy
import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.brute_force.lms import to_snake_case
from tests.brute_force.values import NOT_JSON, parse_json
from tests.inputs import SAMPLE_TABLES, write_tables

TEXTS = [
    "",
    " ",
    "\u00a0\u3000",
    "\x1f",
    "007",
    "a/b c+d%2F",
    "ÖRß 🧪",
    "it's \\ ${x}",
    "1",
    "null",
]
TIMES = [
    *(
        "2026-01-01",
        "2026-02-01 10:11",
        "2026-03-01T07:00:00+07:00",
        "2024-02-29T23:59:59-23:30",
    ),
    *(
        "2026-01-15T10:11:12.123456789Z",
        "2026-02-29",
        "2026-01-01T24:00",
        "2026-01-01T10:00\n",
    ),
    *(
        "2026",
        "2026-01-01Z",
        "2026-03-09T23:29:00Z",
        "2026-03-09T22:30:00+00:00",
        "0000-01-01",
    ),
]
CURSORS = [
    *("5", "10", "?start=5", "x?start=&start=10", "x?start=5&start=10", "x?restart=5"),
    *("x#?start=5", "x?a=1&start=%31%30#start=2", "x?start=-5", "x?start=5.0", "next"),
]
JSON_VALUES = [
    *(
        None,
        True,
        False,
        0,
        1,
        -1,
        5,
        10,
        1.0,
        2.5,
        1e30,
        10**15,
        [],
        [None],
        ["x", 1],
        {},
    ),
    *(
        {"items": [{"employeeId": 7}]},
        [{"rel": "next"}],
        " reelwise LEARNING\t",
        "20260230",
    ),
]
PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"{} x",
        b"{},{}",
        b"1]",
        b'{"a":NaN}',
    ),
    *(
        b"\xef\xbb\xbf{}",
        b'{"a":"\xed\xa0\x80"}',
        b'{"a":"\xc0\xaf"}',
        b"{'a':1}",
        b"\r\n{}\t",
    ),
]
PARAMETERS = [
    *("", "[]", "{}", '{"a":{}}', '{"start":1.0}', '{"start":-3,"startedAt":1}'),
    '{"a":{"b":{"c":{"d":{"Token":{"x":1},"":1.50,"e.f":[{"key":1}]}}}},"\\u006bey":null}',
]
ERROR_TEXTS = [
    *(
        "",
        "secret",
        "xSECRET\u00a0=\u2003a;b api-key:,",
        "password:password=b Authorization: x y",
    ),
    "🧪" * 990 + " private_key = made-up-value and more",
]
FEED_SETTINGS = {
    "page_size": [1, 5, 10],
    "configured": [True, False],
    "lock_ttl_seconds": [1, 3600, 2**31 - 1],
    "retention_days": [1, 2**31 - 1],
    "history_start": [
        *(
            "",
            " 2026-03-08\n",
            "2026-03-12",
            "2026-03-14",
            "2026-02-30",
            "1771027200123",
            "9" * 30,
        ),
        *("2026-03-13T22:00:00Z", "2026-02-27T22:00:00Z", "2026-02-01T00:00"),
        "1969-12-31T23:59:59.9995Z",
    ],
    "remote_dir": ["", "/"],
    "load_mode": ["full", "filtered", "filtered"],
    "filter_status": ["", " ", "CLOSED,", "closed", "CLOSED,\u00a0PLANNING"],
    "filter_site": ["", " ", "NORVIK, SULMAR", "NORVIK,,"],
    "filter_from": ["", "20250230", "20250801", "20260101"],
    "filter_to": ["", " 20251231", "20251231"],
    "secrets": [[], ["", "RED", "HTTP"], [None, "."]],
}
REPORTS = [
    b"\n\r\n",
    b'\xef\xbb\xbf"status",user_id,employee_id,status\r\n\r\n'
    b'"a,""b""\r\nc",u,"",x\r\n,,,\n""\n a ,,e,',
    b"course_id,report_date\nc,2026-02-30\nc,2026-03-01\n\nc, 2026-03-01\nc\n,,\n",
    b'user_id\n""\n \n"' + b'long ""field"" ' * 5000 + b'"',
]


class FaultInjector:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = iter(range(10**9, 10**10))

    def sometimes(self, chance):
        return self.random.random() < chance

    def change(self, row, chance, **choices):
        for column, values in choices.items():
            if self.sometimes(chance):
                row[column] = self.random.choice(values)

    def document(self, node):
        """Mutate one entry of a JSON object or array in place, favoring shallow entries."""
        keys = list(node) if type(node) is dict else range(len(node))
        if not keys:
            return
        key = self.random.choice(keys)
        nested_keys = [
            key for key in keys if node[key] and type(node[key]) in (dict, list)
        ]
        if nested_keys and self.sometimes(
            0.85 if type(node) is list else 3 / (len(node) + 1)
        ):
            self.document(node[self.random.choice(nested_keys)])
        elif type(node) is dict and self.sometimes(0.3):
            value = node[key] if self.sometimes(0.3) else node.pop(key)
            node[
                self.random.choice([to_snake_case(key)] * 6 + ["courseId", "", "é.x"])
            ] = value
        elif self.sometimes(0.15):
            del node[key]
        else:
            node[key] = copy.deepcopy(
                self.random.choice(self._replacements(key, node[key]))
            )

    def _replacements(self, key, old_value):
        if key in ("next", "href", "rel") and self.sometimes(0.7):
            return CURSORS
        if type(old_value) is str and self.sometimes(0.7):
            return TIMES if old_value[:2] == "20" and "-" in old_value[:5] else TEXTS
        return JSON_VALUES

    def payload(self, row, chance):
        document = parse_json(row["raw_payload"])
        if self.sometimes(chance / 8):
            row["raw_payload"] = self.random.choice(PAYLOADS)
        elif (
            document is not NOT_JSON
            and type(document) is dict
            and self.sometimes(chance)
        ):
            for _ in range(self.random.choice([1, 1, 2, 4])):
                self.document(document)
            row["raw_payload"] = json.dumps(
                document, ensure_ascii=self.sometimes(0.5)
            ).encode()

    def with_retries(self, rows, id_column, time_column):
        """Simulate retries by duplicating some rows with new IDs and equal or nearby timestamps."""
        retries = [
            dict(row, **{id_column: next(self.ids)})
            for row in rows
            if self.sometimes(0.15)
        ]
        for row in retries:
            row[time_column] += timedelta(
                seconds=self.random.choice([-90, -1, 0, 0, 1, 90])
            )
        return rows + retries

    def with_copies(self, rows):
        rows = rows + [row for row in rows if self.sometimes(0.1)]
        return self.random.sample(rows, len(rows))


def _copy_with_unique_ids(tables, copy_index):
    """Return a deep copy of the tables with vendors, IDs and object paths unique to that copy."""
    tables = copy.deepcopy(tables)
    for row in (row for rows in tables.values() for row in rows):
        for column, value in row.items():
            if column in ("vendor", "run_id") and value is not None:
                row[column] = f"c{copy_index}_{value}"
            elif column in ("response_id", "download_id", "write_id"):
                row[column] = value + copy_index * 10**6
            elif column == "object_path":
                row[column] = f"c{copy_index}_" + value.replace(
                    "/run_id=", f"/run_id=c{copy_index}_"
                )
    return tables


def _corrupt_fetches(tables, damage, chance):
    responses = damage.with_retries(tables["responses"], "response_id", "fetched_at")
    for row in responses:
        damage.payload(row, chance)
        damage.change(
            row,
            chance / 16,
            http_status=[None, 199, 204, 299, 300, 404, 408, 429, 500],
            error_kind=[None, "timeout", "other"],
            course_id=[None, *TEXTS],
            page_offset=[-1, 0, 1, 2, 3, 5, 10**7],
            data_domain=["unheard_of", "learning_history", "course_catalog"],
            run_id=[row["run_id"] + " /é", "shared by vendors"],
        )
        damage.change(
            row, chance / 4, request_parameters=PARAMETERS, error_text=ERROR_TEXTS
        )
    downloads = damage.with_retries(
        tables["report_downloads"], "download_id", "downloaded_at"
    )
    for row in downloads:
        if damage.sometimes(chance):
            report = damage.random.choice(REPORTS)
            row.update(raw_payload=report, file_size=len(report))
        damage.change(
            row,
            chance / 6,
            error_kind=[None, "not_found", "permission_denied"],
            remote_path=[None, "/elsewhere.csv"],
            file_name=[None, "a/b.csv"],
            file_size=[None, 0],
            modified_at=[None],
            raw_payload=[None, b""],
        )
    tables["responses"] = damage.with_copies(responses)
    tables["report_downloads"] = damage.with_copies(downloads)


def _corrupt_objects(tables, damage, chance):
    path_replacements = [
        *(
            ("offset=", "offset=0"),
            ("-03-", "-13-"),
            ("course_id=", "course_id=+%C3%A9 "),
        ),
        *((".json", ".csv"), (".json", ".json\n"), ("/run_id=", "/extra/run_id=")),
        ("2026-", "2025-"),
    ]
    objects = {}
    for row in tables["stored_objects"]:
        if damage.sometimes(chance):
            path = row["object_path"].replace(*damage.random.choice(path_replacements))
            objects[path] = dict(
                row, object_path=path, raw_payload=row["raw_payload"] + b" "
            )
        if not damage.sometimes(chance / 4):
            damage.payload(
                row, chance * (2 if "manifest" in row["object_path"] else 0.3)
            )
            objects[row["object_path"]] = dict(
                row, raw_payload=row["raw_payload"] or b""
            )
    tables["stored_objects"] = list(objects.values())


def _corrupt_ledger(tables, damage, chance):
    statuses = ["pending", "completed", "failed", "retryable_failed", "terminal_failed"]
    run_ids = [row["run_id"] for row in tables["runs"]]
    for row in tables["runs"]:
        start_times = [run["started_at"] for run in tables["runs"][:2]]
        damage.change(
            row, chance, status=["running"], finished_at=[None], started_at=start_times
        )
        damage.change(
            row, chance / 4, vendor=["unknown"], catalog_completed=[True, False]
        )
    for row in tables["run_courses"] + tables["run_domains"]:
        damage.change(row, chance * 1.5, status=statuses, error_message=[None, "odd"])
    for name in ("runs", "run_domains", "ingested_files"):
        tables[name] = [row for row in tables[name] if not damage.sometimes(chance / 4)]
    for row in tables["vendor_locks"]:
        damage.change(
            row, chance * 1.5, heartbeat_at=[None, "", *TIMES], run_id=run_ids[-3:]
        )
    writes = damage.with_retries(tables["ledger_writes"], "write_id", "written_at")
    operations = sorted({row["op"] for row in writes})
    for row in writes:
        damage.change(
            row, chance / 2, op=["unheard_of", *operations], status=[None, *statuses]
        )
        damage.change(
            row,
            chance / 4,
            run_id=run_ids[:3],
            course_id=[None, ""],
            vendor=[None, "x"],
        )
    tables["ledger_writes"] = damage.with_copies(writes)


def write_fuzzed_tables(
    source_dir, target_dir, seed=1, fault_rates=(0.05, 0.15, 0.3, 0.5)
):
    """Corrupt one copy of the source tables per fault rate and write the union to `target_dir`."""
    originals = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SAMPLE_TABLES
    }
    for name in ("responses", "report_downloads", "ledger_writes"):
        originals[name] = list(
            {next(iter(row.values())): row for row in originals[name]}.values()
        )
    injector = FaultInjector(seed)
    combined = {name: [] for name in SAMPLE_TABLES}
    for copy_index, fault_rate in enumerate(fault_rates):
        tables = _copy_with_unique_ids(originals, copy_index)
        for feed in tables["feeds"]:
            injector.change(feed, fault_rate, **FEED_SETTINGS)
        for feed_index, feed in enumerate(tables["feeds"] * 5):
            idle_feed = dict(feed, vendor=f"{feed['vendor']}_idle{feed_index}")
            injector.change(idle_feed, 0.6, **FEED_SETTINGS)
            tables["feeds"].append(idle_feed)
        for corrupt in (_corrupt_fetches, _corrupt_objects, _corrupt_ledger):
            corrupt(tables, injector, fault_rate)
        for name, rows in tables.items():
            combined[name] += rows
    return write_tables(target_dir, **combined)
