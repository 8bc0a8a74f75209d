"""Declared schemas of the raw site tables and the standard event table."""

from pyspark.sql import types as T

S, D, TS, NTZ, I, L, B = (T.StringType(), T.DoubleType(), T.TimestampType(),
                          T.TimestampNTZType(), T.IntegerType(), T.LongType(), T.BooleanType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITE_SCHEMAS = {
    "clif_patient": _struct(("patient_id", S), ("sex_category", S), ("race_category", S),
                            ("ethnicity_category", S), ("death_dttm", TS)),
    "clif_hospitalization": _struct(("hospitalization_id", S), ("patient_id", S), ("admission_dttm", TS),
                                    ("discharge_dttm", TS), ("age_at_admission", D),
                                    ("admission_type_category", S), ("discharge_category", S)),
    "clif_adt": _struct(("hospitalization_id", S), ("in_dttm", TS), ("out_dttm", TS),
                        ("location_category", S), ("is_planned", B)),
    "clif_vitals": _struct(("hospitalization_id", S), ("recorded_dttm", TS), ("vital_category", S),
                           ("vital_value", D)),
    "clif_labs": _struct(("hospitalization_id", S), ("lab_order_dttm", TS), ("lab_collect_dttm", TS),
                         ("lab_result_dttm", TS), ("lab_order_category", S), ("lab_category", S),
                         ("lab_value", S), ("lab_value_numeric", D), ("reference_unit", S)),
    "clif_respiratory_support": _struct(("hospitalization_id", S), ("recorded_dttm", TS),
                                        ("device_category", S), ("mode_category", S), ("tracheostomy", I),
                                        ("fio2_set", D), ("lpm_set", D), ("peep_set", D),
                                        ("tidal_volume_set", D), ("resp_rate_set", D),
                                        ("pressure_support_set", D)),
    "clif_patient_assessments": _struct(("hospitalization_id", S), ("recorded_dttm", TS),
                                        ("assessment_category", S), ("numerical_value", D),
                                        ("categorical_value", S)),
    "clif_medication_admin_continuous": _struct(("hospitalization_id", S), ("admin_dttm", TS), ("med_name", S),
                                                ("med_category", S), ("med_dose", D), ("med_dose_unit", S),
                                                ("mar_action_name", S)),
    "clif_medication_admin_intermittent": _struct(("hospitalization_id", S), ("admin_dttm", TS), ("med_name", S),
                                                  ("med_category", S), ("med_group", S), ("med_dose", D),
                                                  ("med_dose_unit", S), ("mar_action_name", S)),
    "clif_hospital_diagnosis": _struct(("hospitalization_id", S), ("diagnosis_code", S),
                                       ("diagnosis_code_format", S), ("diagnosis_primary", I)),
    "dose_unit_rules": _struct(("med_category", S), ("from_unit", S), ("to_unit", S), ("factor", D)),
    "code_descriptions": _struct(("code", S), ("description", S)),
    "risk_scores": _struct(("score_id", L), ("task_name", S), ("hospitalization_id", S),
                           ("prediction_dttm", NTZ), ("y_prob", D), ("label", I), ("model_version", S),
                           ("scored_at", TS)),
}

# Columns without which a row cannot be used.
REQUIRED_COLUMNS = {
    "clif_patient": ["patient_id"],
    "clif_hospitalization": ["hospitalization_id", "patient_id", "admission_dttm"],
    "clif_adt": ["hospitalization_id", "in_dttm", "location_category"],
    "clif_vitals": ["hospitalization_id", "recorded_dttm"],
    "clif_labs": ["hospitalization_id", "lab_result_dttm"],
    "clif_respiratory_support": ["hospitalization_id", "recorded_dttm"],
    "clif_patient_assessments": ["hospitalization_id", "recorded_dttm"],
    "clif_medication_admin_continuous": ["hospitalization_id", "admin_dttm"],
    "clif_medication_admin_intermittent": ["hospitalization_id", "admin_dttm"],
    "clif_hospital_diagnosis": ["hospitalization_id", "diagnosis_code"],
    "dose_unit_rules": ["med_category", "from_unit", "to_unit"],
    "code_descriptions": ["code"],
    "risk_scores": ["score_id", "task_name", "hospitalization_id", "prediction_dttm"],
}

CLINICAL_TABLES = [
    "clif_patient", "clif_hospitalization", "clif_adt", "clif_vitals", "clif_labs",
    "clif_respiratory_support", "clif_patient_assessments", "clif_medication_admin_continuous",
    "clif_medication_admin_intermittent", "clif_hospital_diagnosis",
]

EVENT_SCHEMA = _struct(("subject_id", S), ("time", NTZ), ("code", S), ("numeric_value", D),
                       ("text_value", S), ("hospitalization_id", S), ("hospitalization_join_id", S))
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
