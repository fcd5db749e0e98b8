"""Predict the probability of completing an enrollment from features known when it is added."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursekeep.functions.times import timestamp_literal
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import OrderedGroups
from coursekeep.operators.pages import get_latest_records, read_records
from coursekeep.session import materialize
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import lms

# Single-row table with the current model's path and its holdout metrics.
COMPLETION_MODEL = Table("completion_model")

FEATURES = ["vendor", "course", "job_title", "accepted_terms", "has_due_date"]
# Hash buckets per distinct feature value, to keep collisions rare.
BUCKETS_PER_VALUE = 16
# L2 regularization strength, expressed as the precision of a zero-mean Gaussian prior. Keeps
# predictions for courses or job titles with few enrollments close to the base rate.
PRIOR_PRECISION = 10.0
# Convergence threshold on the relative loss improvement per iteration. Training fails if it is
# not reached before MAX_ITERATIONS.
TOLERANCE = 1e-5
MAX_ITERATIONS = 1000

_SCORE_OUTPUT_COLUMNS = ["vendor", "enrollment_id", "completed"]


@dataclass(frozen=True)
class _Model:
    """A logistic regression with coefficients only for the hash ``buckets`` seen in training.

    Each training iteration collects one value per coefficient in a single process, and nearly all
    buckets are empty. ``slots`` maps each used bucket to its coefficient index, ``slot``.
    """

    regression: LogisticRegressionModel
    buckets: int
    slots: DataFrame

    def save(self, path: str) -> None:
        self.regression.save(path)
        self.slots.write.parquet(f"{path}/slots")

    @classmethod
    def load(cls, spark: SparkSession, path: str, buckets: int) -> _Model:
        """Load a saved model, using an identity slot mapping if every bucket has a coefficient."""
        regression = LogisticRegressionModel.load(path)
        if regression.numFeatures < buckets:
            return cls(regression, buckets, spark.read.parquet(f"{path}/slots"))
        slots = spark.range(buckets).selectExpr("int(id) AS bucket", "int(id) AS slot")
        return cls(regression, buckets, slots)


def enrollment_completion_model(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    train_before: datetime,
) -> DataFrame:
    """Fit a logistic regression on enrollments added before ``train_before`` and score later ones.

    The model is saved in the lake, and ``completion_model`` reports its area under the ROC curve
    and Brier score on the scored enrollments. With no training data, every probability is 0.5.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    enrollments = materialize(_read_enrollments(tables))
    is_before_cutoff = F.col("date_added") < timestamp_literal(train_before)
    training_data = enrollments.where(is_before_cutoff)
    training_count = training_data.count()
    model, model_path = None, None
    if training_count:
        model = _fit(training_data, training_count)
        model_path = f"models/completion-{uuid.uuid4().hex}"
        model.save(f"{tables.lake.root}/{model_path}")

    predictions = _score(enrollments.where(~is_before_cutoff), model)
    model_summary = _compute_metrics(predictions).withColumns(
        {
            "training_records": F.lit(training_count).cast("bigint"),
            "features": F.lit(model and model.buckets).cast("bigint"),
            "model_path": F.lit(model_path).cast("string"),
        }
    )
    tables.commit(COMPLETION_MODEL.replace(model_summary))
    return predictions


def score_enrollments(spark: SparkSession, input_dir: str, lake_dir: str) -> DataFrame:
    """Score all enrollments in a later batch with the model saved in the lake."""
    tables = Workspace(spark, input_dir, lake_dir)
    path, buckets = (
        tables.lake.read(COMPLETION_MODEL.name).select("model_path", "features").first()
    )
    model = _Model.load(spark, f"{tables.lake.root}/{path}", buckets) if path else None
    return _score(_read_enrollments(tables), model)


def _read_enrollments(tables: Workspace) -> DataFrame:
    fields = (
        "record_id",
        "course_id",
        "job_title",
        "accepted_terms",
        "date_due",
        "date_added",
        "date_completed",
    )
    records = read_records(
        tables.read("responses"), tables.read("feeds"), [lms.HISTORY], fields
    )
    return get_latest_records(records, "record_id").select(
        "vendor",
        "job_title",
        "accepted_terms",
        "date_added",
        F.col("record_id").alias("enrollment_id"),
        F.concat_ws("/", "vendor", "course_id").alias("course"),
        F.isnotnull("date_due").alias("has_due_date"),
        F.isnotnull("date_completed").alias("completed"),
    )


def _label() -> Column:
    return F.col("completed").cast("double").alias("label")


def _hash_features(rows: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """Hash each row's features and explode them into rows of key, ``bucket`` and ``value``."""
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=buckets
    )
    vector = F.unwrap_udt("features")
    entries = F.inline(F.arrays_zip(vector["indices"], vector["values"]))
    return hasher.transform(rows).select(*key, entries.alias("bucket", "value"))


def _index_buckets(hashed_features: DataFrame) -> DataFrame:
    """Assign each used bucket a zero-based index, ``slot``."""
    used_buckets = (
        hashed_features.select("bucket").distinct().withColumn("first_slot", F.lit(0))
    )
    numbered_buckets = (
        OrderedGroups.of(used_buckets, ["first_slot"], ["bucket"])
        .numbered("number")
        .rows
    )
    return materialize(
        numbered_buckets.selectExpr("bucket", "int(first_slot + number - 1) AS slot")
    )


def _with_features(
    hashed_features: DataFrame, slots: DataFrame, num_features: int
) -> DataFrame:
    """Assemble one sparse feature vector per key, ignoring buckets that have no slot."""
    key = hashed_features.drop("bucket", "value").columns
    indexed_features = lookup(
        hashed_features, slots, ["bucket"], salt_by=key, how="left", may_broadcast=False
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("slot"), F.struct("slot", "value")))
    )
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        entries["slot"].alias("indices"),
        entries["value"].alias("values"),
    )
    feature_vectors = indexed_features.groupBy(key).agg(vector.alias("features"))
    return materialize(
        feature_vectors,
        StructType([*feature_vectors.select(key).schema]).add("features", VectorUDT()),
    )


def _fit(training_data: DataFrame, count: int) -> _Model:
    """Fit the model, first collapsing rows with the same features and label into a weighted row."""
    weighted_samples = materialize(
        training_data.groupBy(*FEATURES, _label()).agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=PRIOR_PRECISION / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    total_cardinality = sum(
        weighted_samples.agg(*map(F.approx_count_distinct, FEATURES)).first()
    )
    buckets = 1 << (BUCKETS_PER_VALUE * total_cardinality).bit_length()
    hashed_features = _hash_features(
        weighted_samples, weighted_samples.columns, buckets
    )
    slots = _index_buckets(hashed_features)
    regression = estimator.fit(_with_features(hashed_features, slots, slots.count()))
    if regression.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The model has not converged after {MAX_ITERATIONS} passes"
        )
    return _Model(regression, buckets, slots)


def _score(enrollments: DataFrame, model: _Model | None) -> DataFrame:
    probability = F.lit(0.5)
    if model is not None:
        hashed_features = _hash_features(
            enrollments, _SCORE_OUTPUT_COLUMNS, model.buckets
        )
        num_features = model.regression.numFeatures
        enrollments = model.regression.transform(
            _with_features(hashed_features, model.slots, num_features)
        )
        probability = vector_to_array("probability")[1]
    return enrollments.select(*_SCORE_OUTPUT_COLUMNS, probability.alias("probability"))


def _compute_metrics(predictions: DataFrame) -> DataFrame:
    scores_and_labels = predictions.select("probability", _label())
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scores_and_labels
    )
    return scores_and_labels.agg(
        F.count("*").alias("scored_records"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
