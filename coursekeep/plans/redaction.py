"""Redact error messages and request parameters so they are safe to store and display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.redaction import redacted_parameter_values, redacted_text
from coursekeep.operators.joins import lookup
from coursekeep.operators.sizes import repartition_for_parsing
from coursekeep.sources.workspace import Workspace


def redact_error_text(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Redact the feed's secrets and credential-like values from each attempt's error text.

    ``strict`` also redacts the credential that follows an authentication scheme such as Bearer.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    errors = tables.read("responses").where("error_text IS NOT NULL")
    secrets = tables.read("feeds").select("vendor", "secrets")
    error_text = F.col("error_text")
    return (
        lookup(errors, secrets, ["vendor"], salt_by=["response_id"], how="left")
        .withColumn(
            "redacted_text", redacted_text(error_text, F.col("secrets"), strict=strict)
        )
        .select(
            "response_id",
            "redacted_text",
            (F.col("redacted_text") != error_text).alias("changed"),
        )
        .distinct()
    )


def redact_request_parameters(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten request parameters to one row per attempt and value, redacting sensitive values."""
    responses = Workspace(spark, input_dir, lake_dir).read("responses")
    attempts = responses.select("response_id", "request_parameters")
    value = F.col("value")
    is_simple_type = js.has_type(value, "string", "integer", "boolean")
    return (
        repartition_for_parsing(attempts.distinct())
        .select(
            "response_id",
            F.inline(redacted_parameter_values(F.col("request_parameters"))),
        )
        .select(
            "response_id",
            "key_path",
            F.when(is_simple_type, value.cast("string")).alias("value_text"),
            F.to_json(value).alias("value_json"),
            "redacted",
        )
    )
