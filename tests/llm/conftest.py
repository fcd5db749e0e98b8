import pytest

from coursekeep.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0))


@pytest.fixture(scope="session")
def many_tasks(as_if_huge):
    """Return a session that also disables AQE partition coalescing to simulate large shuffles."""
    session = as_if_huge.newSession()
    for key, value in as_if_huge.conf.getAll.items():
        if key.startswith(("spark.coursekeep.", "spark.sql.autoBroadcast")):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    """Return the sample documents keyed by doc_id."""
    rows = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    return {row.doc_id: row for row in sorted(rows)}
