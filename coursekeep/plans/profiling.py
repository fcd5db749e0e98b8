"""Data profiling for raw pages: field frequencies, distinct learner counts and payload sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import tally
from coursekeep.functions.outcomes import size_bytes
from coursekeep.functions.text import not_blank
from coursekeep.operators.pages import read_pages, read_records
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import ENVELOPES, HISTORIES
from coursekeep.vendors.envelope import dispatch_by_envelope

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
LEARNER_SKETCH_BITS = 14
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def record_field_profile(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return record count, vendor count and first/last seen time per top-level field and JSON type.

    Fields are pre-aggregated per page during parsing, so the data sorted and shuffled to select
    each request's response doesn't grow with the number of records in the page.
    """

    def tag_fields_with_type(record: Column) -> Column:
        tagged_fields = F.transform_values(
            record, lambda name, value: F.concat(js.type_tag(value), name)
        )
        return F.map_values(tagged_fields)

    tables = Workspace(spark, input_dir, lake_dir)
    records = dispatch_by_envelope(
        ENVELOPES, lambda envelope: envelope.record_list("MAP<STRING, VARIANT>")
    )
    field_counts = tally(
        F.flatten(F.transform(F.array_compact(records), tag_fields_with_type))
    )
    vendor_stats = (
        read_pages(tables.read("responses"), tables.read("feeds"), fields=field_counts)
        .select("*", F.inline("fields").alias("tagged", "records"))
        .groupBy("kind", "data_domain", "tagged", "vendor")
        .agg(
            F.sum("records").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    field_name = F.substr("tagged", F.lit(js.TAG_LENGTH + 1)).alias("field_name")
    json_type = js.type_name(F.left("tagged", F.lit(js.TAG_LENGTH))).alias("json_type")
    return vendor_stats.groupBy("kind", "data_domain", field_name, json_type).agg(
        F.sum("records").alias("records"),
        F.count_distinct("vendor").alias("vendor_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def approx_distinct_learners(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count records and estimate distinct learners per vendor kind, by UTC month and overall."""
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    month = F.col("occurred_at").cast("date").cast("string").substr(1, len("YYYY-MM"))
    sketch = F.hll_sketch_agg(F.xxhash64("vendor", "user_id"), LEARNER_SKETCH_BITS)
    return (
        read_records(responses, feeds, HISTORIES, ["user_id", "occurred_at"])
        .where(not_blank("user_id") & F.isnotnull("occurred_at"))
        .withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("kind", "period")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_estimate(sketch).alias("learners"),
        )
    )


def approx_payload_quantiles(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the maximum and approximate p50, p95 and p99 payload sizes per kind and domain."""
    tables = Workspace(spark, input_dir, lake_dir)
    pages = read_pages(
        tables.read("responses"), tables.read("feeds"), size_bytes=size_bytes()
    )
    quantiles = F.percentile_approx("size_bytes", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return pages.groupBy("kind", "data_domain").agg(
        F.count("*").alias("pages"),
        F.max("size_bytes").alias("max_bytes"),
        quantiles[0].alias("p50_bytes"),
        quantiles[1].alias("p95_bytes"),
        quantiles[2].alias("p99_bytes"),
    )
