"""Test that jobs read their settings from the Spark configuration."""

from datetime import date, datetime

from coursekeep.plans import catalogs, reports
from coursekeep.settings import REPORT_LAG_DAYS, RESOLD_PROVIDER, TIME_ZONE
from tests.comparing import values
from tests.inputs import course, feed, make_lms_page, make_response, write_tables


def test_report_dates_and_cutoffs_use_configured_time_zone_across_dst(spark, input_dir):
    session = spark.newSession()
    session.conf.set(TIME_ZONE.key, "America/New_York")
    session.conf.set(REPORT_LAG_DAYS.key, "2")
    write_tables(
        input_dir,
        feeds=[feed("business", history_start="2026-03-06")],
        report_downloads=[],
    )

    lateness_df = reports.report_delivery_lateness(
        session, input_dir, now=datetime(2026, 3, 10, 1)
    )
    assert values(lateness_df, "report_date", "cutoff_at") == [
        (date(2026, 3, 6), datetime(2026, 3, 7, 12)),
        (date(2026, 3, 7), datetime(2026, 3, 8, 11)),
    ]


def test_resold_provider_is_configurable(spark, input_dir):
    session = spark.newSession()
    session.conf.set(RESOLD_PROVIDER.key, "Große Kurse")
    courses = [
        course("a", vendor="GROSSE KURSE "),
        course("b", vendor=RESOLD_PROVIDER.default),
    ]
    catalog = make_response(
        "lms", "course_catalog", 0, make_lms_page("courses", courses)
    )
    write_tables(input_dir, feeds=[feed("lms")], responses=[catalog])

    assert values(catalogs.select_catalog_courses(session, input_dir), "course_id") == [
        "b"
    ]
