"""Test sketch estimates against exact values, and the completion model on held-out enrollments."""

from bisect import bisect_left, bisect_right
from datetime import datetime
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from coursekeep.plans import completion_model, profiling
from tests.brute_force.lms import get_field
from tests.brute_force.records import get_latest_records, extract_learning_activity
from tests.brute_force.values import blank, group_by_key, parse_iso_timestamp
from tests.comparing import values
from tests.inputs import enrollment, feed, make_lms_page, make_response, write_tables
from tests.sample_jobs import JOBS

fit_and_score = JOBS["enrollment_completion_model"]


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_learner_estimates_are_within_five_percent(spark, tables):
    learners = {}
    for page, record in tables.records("", "learning_history"):
        user, _, event_time = extract_learning_activity(page, record)
        if event_time and not blank(user):
            for period in (event_time.isoformat()[:7], "all"):
                learners.setdefault((page.kind, period), []).append((page.vendor, user))

    rows = profiling.approx_distinct_learners(spark, tables.folder).collect()
    assert sorted((row.kind, row.period) for row in rows) == sorted(learners)
    for row in rows:
        exact = learners[row.kind, row.period]
        assert row.records == len(exact)
        assert row.learners == pytest.approx(len(set(exact)), rel=0.05, abs=2)


def test_payload_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = group_by_key(tables.pages(), lambda page: (page.kind, page.data_domain))

    rows = profiling.approx_payload_quantiles(spark, tables.folder).collect()
    assert sorted((row.kind, row.data_domain) for row in rows) == sorted(groups)
    for row in rows:
        sizes = sorted(
            len(page.raw_payload) for page in groups[row.kind, row.data_domain]
        )
        assert (row.pages, row.max_bytes) == (len(sizes), sizes[-1])
        for quantile, estimate in (
            (0.5, row.p50_bytes),
            (0.95, row.p95_bytes),
            (0.99, row.p99_bytes),
        ):
            ranks = (rank for rank, size in enumerate(sizes, 1) if size == estimate)
            assert (
                min(abs(rank - quantile * row.pages) for rank in ranks)
                <= 1 + 0.005 * row.pages
            )


def test_field_profile_preaggregates_fields_per_page(spark, input_dir, monkeypatch):
    page_dfs, read_pages = [], profiling.read_pages

    def spy_read_pages(*args, **kwargs):
        page_dfs.append(read_pages(*args, **kwargs))
        return page_dfs[-1]

    monkeypatch.setattr(profiling, "read_pages", spy_read_pages)
    records = [*({"id": i, "": None} for i in range(500)), {"id": "x"}, {}, 7]
    page = make_response("skills", "skill_taxonomy", 1, {"items": records})
    write_tables(input_dir, feeds=[feed("skills")], responses=[page, page])
    profile_df = profiling.record_field_profile(spark, input_dir)

    expected = [("", "null", 500), ("id", "integer", 500), ("id", "string", 1)]
    assert values(profile_df, "field_name", "json_type", "records") == expected
    assert values(page_dfs[0], "size(fields)") == [len(expected)]


def area_under_roc(scored):
    """Return ROC AUC: the probability that a completed enrollment outscores an incomplete one."""
    negatives = sorted(score for completed, score in scored if not completed)
    doubled_ranks = (
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for completed, s in scored
        if completed
    )
    return mean(doubled_ranks) / (2 * len(negatives))


def score_by_job_title(tables):
    def is_completed(record):
        return get_field(record, "dateCompleted") is not None

    records = [
        record
        for _, record in get_latest_records(
            tables.records("lms", "learning_history"), "id"
        ).values()
    ]
    by_is_train = group_by_key(
        records,
        lambda r: parse_iso_timestamp(get_field(r, "dateAdded")) < datetime(2026, 1, 1),
    )
    by_title = group_by_key(
        by_is_train[True], lambda record: get_field(record, "jobTitle")
    )
    rates = {title: mean(map(is_completed, group)) for title, group in by_title.items()}
    base_rate = mean(map(is_completed, by_is_train[True]))
    return [
        (is_completed(r), rates.get(get_field(r, "jobTitle"), base_rate))
        for r in by_is_train[False]
    ]


def test_saved_model_meets_job_title_baseline_auc(
    spark, sample_tables, lake_dir, stored
):
    result_df = fit_and_score(spark, sample_tables.folder, lake_dir)
    scored = values(result_df, "completed", "probability")
    baseline = score_by_job_title(sample_tables)

    assert sorted(label for label, _ in scored) == sorted(
        label for label, _ in baseline
    )
    assert area_under_roc(scored) >= area_under_roc(baseline)
    model_metadata = stored("completion_model").first()
    assert model_metadata.area_under_roc == pytest.approx(
        area_under_roc(scored), abs=0.005
    )
    rescored_df = completion_model.score_enrollments(
        spark, sample_tables.folder, lake_dir
    )
    assert result_df.exceptAll(rescored_df).isEmpty()


def test_feature_count_scales_with_course_cardinality(
    spark, input_dir, lake_dir, stored
):
    records = [enrollment(str(i), courseId=str(i)) for i in range(9000)]
    page = make_response(
        "lms",
        "learning_history",
        0,
        make_lms_page("enrollments", records),
        course_id="c",
    )
    fit_and_score(
        spark, write_tables(input_dir, feeds=[feed("lms")], responses=[page]), lake_dir
    )
    assert stored("completion_model").first().features > 10 * len(records)


def test_only_used_hash_buckets_have_weights(spark, input_dir, lake_dir, stored):
    train = [enrollment(str(i), courseId=str(i)) for i in range(100)]
    train.append(enrollment("done", courseId="easy", dateCompleted="2025-12-02"))
    holdout = [
        enrollment(name, courseId=name, dateAdded="2026-02-01")
        for name in ("easy", "unseen")
    ]
    payload = make_lms_page("enrollments", train + holdout)
    page = make_response("lms", "learning_history", 0, payload, course_id="c")
    write_tables(input_dir, feeds=[feed("lms")], responses=[page])
    scores = dict(
        values(
            fit_and_score(spark, input_dir, lake_dir), "enrollment_id", "probability"
        )
    )

    model_path = stored("completion_model").first().model_path
    num_weights = LogisticRegressionModel.load(f"{lake_dir}/{model_path}").numFeatures
    assert num_weights < len(train) + len(completion_model.FEATURES)
    assert scores["easy"] > scores["unseen"] > 0


def test_fit_raises_when_not_converged(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(completion_model, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_and_score(spark, tiny_tables.folder)


def probabilities(spark, input_dir, train_labels, holdout_labels):
    def make_records(date_added, labels):
        return [
            enrollment(
                f"{date_added} {i}",
                dateAdded=date_added,
                dateCompleted=date_added if label else None,
            )
            for i, label in enumerate(labels)
        ]

    records = make_records("2025-12-31", train_labels) + make_records(
        "2026-01-01", holdout_labels
    )
    page = make_response(
        "lms",
        "learning_history",
        0,
        make_lms_page("enrollments", records),
        course_id="c1",
    )
    write_tables(input_dir, feeds=[feed("lms")], responses=[page])
    return values(fit_and_score(spark, input_dir), "probability")


def test_empty_training_set_predicts_one_half(spark, input_dir):
    assert probabilities(spark, input_dir, [], [True, False]) == [0.5, 0.5]


def test_single_class_training_set_yields_probabilities(spark, input_dir):
    (probability,) = probabilities(spark, input_dir, [True, True], [False])
    assert 0.5 < probability <= 1


def test_holdout_labels_do_not_leak_into_model(spark, input_dir):
    train_labels = [True, True, False]
    completed_probs = probabilities(spark, input_dir, train_labels, [True] * 9)
    assert completed_probs == pytest.approx(
        probabilities(spark, input_dir, train_labels, [False] * 9)
    )
    assert probabilities(spark, input_dir, train_labels, []) == []
