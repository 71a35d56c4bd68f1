import datetime as dt

import pytest

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
GOOD = ('{"n_assessments_submitted": 3, "n_active_days": 10, "total_clicks": 250, '
        '"weighted_avg_score": 71.5, "avg_score": 68.0, "n_late_submissions": 0}')

# Made-up scoring requests, several deliberately malformed.
REQUESTS = [
    (1, T0, '{"students": [' + GOOD + ']}'),
    (1, T0, '{"students": [' + GOOD + ']}'),                       # exact copy
    (2, T0, '{"students": [' + GOOD + ', {"n_assessments_submitted": 2.5, "n_active_days": "4",'
            ' "total_clicks": -1, "weighted_avg_score": 100.01, "avg_score": 100,'
            ' "n_late_submissions": 3.0, "extra": true}]}'),
    (3, T0, '{"students": []}'),
    (4, T0, '{"student": [' + GOOD + ']}'),                         # misspelt key
    (5, T0, '{"students": [' + GOOD),                               # truncated JSON
    (6, T0, None),
    (7, T0, '{"students": [{"avg_score": 50}]}'),                   # missing fields
    (8, T0, '{"students": [{"n_assessments_submitted": 1}]}'),
    (8, T0 + dt.timedelta(days=1), '{"students": [' + GOOD + ', ' + GOOD + ']}'),  # later payload
]


def test_only_decimal_notation_is_a_number(spark):
    from passcast.functions.cleaning import number
    texts = ["78", " 78.5 ", "-.5", "1e2", "78d", "0x1p3", "NaN", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(number(df.t)).collect()] == [78, 78.5, -0.5, 100, None, None, None, None, None]


def test_outcome_counts_add_up(spark):
    from passcast.plans import marts
    # Made-up enrolments of one course run.
    rows = [("Pass", 1), ("Fail", 0), ("Withdrawn", 0), ("Withdrawn", 0), ("Deferred", None), (None, None)]
    df = spark.createDataFrame([("A", "2020B", r, p, 1, 1, 1.0) for r, p in rows],
                               "code_module string, code_presentation string, final_result string, label_pass int, "
                               "total_clicks long, n_active_days long, avg_score double")
    r = marts.course_run_outcomes(df).first()
    assert (r.n_enrolments, r.n_pass, r.n_fail, r.n_withdrawn, r.n_unknown_outcome) == (6, 1, 1, 2, 2)
