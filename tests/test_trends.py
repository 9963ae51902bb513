from datetime import date

from larder.analytics.trends import compute_monthly_backlog, estimate_survival_curves
from tests.support import collect_sorted, table


def make_recalls(spark, *periods):
    rows = [
        {"recall_initiation_date": start, "termination_date": end}
        for start, end in periods
    ]
    return table(spark, "silver_recalls", rows)


def test_backlog_includes_every_month_across_midnight_dst_transition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    recalls_df = make_recalls(session, (date(2023, 10, 5), date(2024, 1, 31)))
    assert collect_sorted(
        compute_monthly_backlog(recalls_df, date(2026, 1, 1)),
        "month_end",
        "avg_age_days",
    ) == [
        (date(2023, 10, 31), 26.0),
        (date(2023, 11, 30), 56.0),
        (date(2023, 12, 31), 87.0),
    ]


def test_survival_curves_treat_open_recalls_as_censored(spark):
    recalls_df = make_recalls(
        spark,
        (date(2026, 1, 1), date(2026, 1, 3)),
        (date(2026, 1, 7), None),
        (date(2026, 1, 1), date(2026, 1, 6)),
        (date(2026, 1, 1), date(2027, 1, 1)),
    )
    curve_df = estimate_survival_curves(recalls_df, today=date(2026, 1, 10))
    assert collect_sorted(curve_df) == [(None, 2, 4, 1, 0.75), (None, 5, 2, 1, 0.375)]
