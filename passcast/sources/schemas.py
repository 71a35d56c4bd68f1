"""Declared schemas of the seven raw sources and the side tables.

Six numeric columns may hold the '?' placeholder, so they are declared as
text and cleaned later: assessments.date, student_assessment.score,
student_registration.date_registration / date_unregistration and
vle.week_from / week_to.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(("code_module", S), ("code_presentation", S),
                       ("module_presentation_length", L)),
    "assessments": _schema(("code_module", S), ("code_presentation", S), ("id_assessment", L),
                           ("assessment_type", S), ("date", S), ("weight", D)),
    "vle": _schema(("id_site", L), ("code_module", S), ("code_presentation", S),
                   ("activity_type", S), ("week_from", S), ("week_to", S)),
    "student_info": _schema(("code_module", S), ("code_presentation", S), ("id_student", L),
                            ("gender", S), ("region", S), ("highest_education", S),
                            ("imd_band", S), ("age_band", S), ("num_of_prev_attempts", L),
                            ("studied_credits", L), ("disability", S), ("final_result", S)),
    "student_registration": _schema(("code_module", S), ("code_presentation", S),
                                    ("id_student", L), ("date_registration", S),
                                    ("date_unregistration", S)),
    "student_assessment": _schema(("id_assessment", L), ("id_student", L),
                                  ("date_submitted", L), ("is_banked", L), ("score", S)),
    "student_vle": _schema(("code_module", S), ("code_presentation", S), ("id_student", L),
                           ("id_site", L), ("date", L), ("sum_click", L)),
}

RAW_TABLES = list(RAW_SCHEMAS)

PREDICTION_REQUESTS = _schema(("request_id", L), ("received_at", T.TimestampType()),
                              ("payload", S))

INGESTION_LOG = _schema(("source_name", S), ("timestamp", S), ("status", S),
                        ("row_count", L), ("error_message", S), ("original_source", S))

SOURCE_LISTINGS = _schema(("source_dir", S), ("listed_at", T.TimestampType()),
                          ("file_name", S), ("modified_at", T.TimestampType()),
                          ("size_bytes", L))
