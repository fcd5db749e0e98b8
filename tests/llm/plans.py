"""Helpers for inspecting query plans and running the equivalent SQL in DuckDB."""

import re
from contextlib import redirect_stdout
from io import StringIO

import duckdb

from coursekeep.llm.queries import get_equivalent_sql


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", get_query_plan(df)))


def run_sql(query_name, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(
            connection.execute(get_equivalent_sql(query_name)).fetchall(), key=repr
        )
