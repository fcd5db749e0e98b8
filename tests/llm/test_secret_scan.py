"""Test secret candidate detection and the random forest filter. All credentials are synthetic."""

import hashlib
import random
import string

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from coursekeep.llm.forest import Forest
from coursekeep.llm.secret_scan import (
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from coursekeep.session import materialize
from tests.comparing import values
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plans import uses_python_udf

FINDINGS_SCHEMA = (
    "path STRING, before STRING, value STRING, after STRING, is_secret BOOLEAN"
)


def generate_findings(seed, count):
    """Yield labeled secrets and false positives that differ only in value, path or context."""
    rng = random.Random(seed)
    for _ in range(count):
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=23)) + "7"
        placeholder = "_".join(
            rng.choices(["your", "example", "password", "here", "test"], k=4)
        )
        prefix = rng.choice(["password=", "api_key: ", 'token = "'])
        yield "app/main.py", prefix, value, "", True
        yield "app/main.py", prefix, placeholder, "", False
        yield "tests/fixtures.py", prefix, value, "", False
        yield "app/main.py", "commit ", value, "", False


@pytest.fixture(scope="module")
def model(spark):
    null_rows = [
        (None, None, "abc123", None, False),
        ("a", "", None, "", True),
        ("a", "", "x", "", None),
    ]
    return train_secret_filter(
        spark.createDataFrame([*generate_findings(1, 150), *null_rows], FINDINGS_SCHEMA)
    )


def test_forest_expression_matches_mllib_predictions(spark):
    train_df = spark.range(500, numPartitions=1).selectExpr(
        "array(rand(1), rand(2) - 0.5, rand(3) / 1e5) AS features", "rand(4) AS noise"
    )
    label_expr = "features[0] + features[1] + features[2] * 1e5 + noise > 1.5 AS label"
    train_df = materialize(train_df.selectExpr("features", label_expr))
    forest = Forest.fit(train_df, trees=5, depth=4)

    vectors_df = train_df.select(
        forest.probability(F.col("features")).alias("own"),
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    mllib_model = RandomForestRegressor(numTrees=5, maxDepth=4, seed=0).fit(vectors_df)
    assert (
        max(values(mllib_model.transform(vectors_df), "abs(own - prediction)")) < 1e-9
    )


def test_candidates_have_exact_spans_and_context(spark):
    templates = {
        "hunter2!x": "DB_PASSWORD = '{}'",
        "s3cr3t": "postgres://app:{}@db.invalid/app",
        "abc.def-1234567890": "Authorization: Bearer {}",
        "AKIA" + "MADEUP" * 2 + "ZZZZ": "é\U0001f9ea {}",
        "eyJmYWRlIjoidXAi.eyJub3QiOiJyZWFsIn0.c2ln": "jwt {}",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----": "{}",
    }
    benign_line = (
        "note: nothing at 12:30:45 on https://a.invalid/b internationalisations "
        + "7" * 24
    )
    text = "\n".join(
        [
            *(template.format(value) for value, template in templates.items()),
            benign_line,
        ]
    )

    candidates = (
        find_candidates(documents(spark, [(1, text)])).orderBy("start").collect()
    )

    assert [row.value for row in candidates] == list(templates)
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.value + row.after)


def test_filters_false_positives_in_unseen_findings(spark, model):
    unseen = list(generate_findings(2, 50))
    rows = [
        (n, f"{generate_text(9, n)} {f[1]}{f[2]} end", None, f[0])
        for n, f in enumerate(unseen)
    ]

    findings_df = scan_secrets(materialize(documents(spark, rows)), model)

    assert not uses_python_udf(findings_df) and "value" not in findings_df.columns
    predictions = dict(values(findings_df, "doc_id", "is_secret"))
    assert sum(
        predictions[n] == finding[4] for n, finding in enumerate(unseen)
    ) >= 0.98 * len(unseen)


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    assert (
        scan_secrets(odd_docs, model).isEmpty()
        and scan_secrets(no_docs, model).isEmpty()
    )

    value = "Xq7Rw2Lp9Zk4Vb8Nc3Jm6Td1"
    long_doc = f"{LONG_TEXT} password={value}"
    blob = "commit " + "a1" * 200_000
    rows = [
        (1, long_doc),
        (1, long_doc),
        (None, f"password={value}"),
        (2, blob),
        (3, "x" * 400_000),
    ]
    findings_df = scan_secrets(with_conflicting_columns(documents(spark, rows)), model)
    assert values(findings_df, "doc_id", "start", "length", "is_secret") == [
        (1, len(long_doc) - len(value), len(value), True),
        (2, 7, 400_000, False),
        (None, 9, len(value), True),
    ]
    assert hashlib.sha256(value.encode()).hexdigest() in values(
        findings_df, "value_sha256"
    )


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="are not"):
        train_secret_filter(
            spark.createDataFrame([("a", "", "abc123", "", True)], FINDINGS_SCHEMA)
        )
