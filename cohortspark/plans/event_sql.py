"""Reference SQL (DuckDB dialect) for the event and feature jobs, used to test them."""

from .cohort_sql import COHORT_EXTUBATION_SQL, COHORT_LTACH_SQL, COHORT_MORTALITY_SQL, COHORT_READMISSION_SQL, COHORT_SEPSIS_SQL
from .cohort_sql import ICU_CTE, MORTALITY_CTE, SEPSIS_CTE, STITCH_CTE, _local, _norm

_IDX = """
idx AS (SELECT hospitalization_id, hospitalization_join_id, patient_id AS subject_id FROM stitch)"""


def _unk(x: str) -> str:
    return f"coalesce(nullif({x}, ''), 'UNK')"


def _emit(table: str, time_col: str, code: str, num: str, text: str, where: str = "TRUE") -> str:
    return f"""SELECT i.subject_id, {_local('r.' + time_col)} AS time, {code} AS code,
       CAST({num} AS DOUBLE) AS numeric_value, CAST({text} AS VARCHAR) AS text_value,
       r.hospitalization_id, i.hospitalization_join_id
FROM {table} r JOIN idx i USING (hospitalization_id)
WHERE r.{time_col} IS NOT NULL AND ({where})"""


EVENTS_VITALS_Q = _emit("clif_vitals", "recorded_dttm", f"'VITAL//' || {_norm('r.vital_category')}",
                        "r.vital_value", "NULL", "trim(r.vital_category) <> ''")
EVENTS_LABS_Q = _emit(
    "clif_labs", "lab_result_dttm",
    f"'LAB//' || {_unk(_norm('r.lab_category'))} || '//' || {_unk('lower(trim(r.reference_unit))')} || '//' || "
    f"{_unk(_norm('r.lab_order_category'))}",
    "r.lab_value_numeric",
    "CASE WHEN r.lab_value_numeric IS NULL AND trim(r.lab_value) <> '' THEN trim(r.lab_value) END",
    "trim(r.lab_category) <> ''")
EVENTS_ASSESSMENTS_Q = _emit(
    "clif_patient_assessments", "recorded_dttm", f"'PA//' || {_norm('r.assessment_category')}",
    "r.numerical_value", "r.categorical_value",
    f"trim(r.assessment_category) <> '' AND {_norm('r.assessment_category')} IN "
    "('gcs_total', 'gcs_eye', 'gcs_verbal', 'gcs_motor', 'rass')")


def _meds(table: str, prefix: str) -> str:
    return _emit(table, "admin_dttm",
                 f"'{prefix}//' || {_unk(_norm('r.med_category'))} || '//' || {_unk('lower(trim(r.med_dose_unit))')}"
                 f" || '//' || {_unk(_norm('r.mar_action_name'))}",
                 "r.med_dose", "NULL", "trim(r.med_category) <> ''")


EVENTS_MEDS_CONTINUOUS_Q = _meds("clif_medication_admin_continuous", "MED_CON")
EVENTS_MEDS_INTERMITTENT_Q = _meds("clif_medication_admin_intermittent", "MED_INT")

_RESP_PARTS = [
    ("'RESP//device_category//' || " + _norm("r.device_category"), "NULL", "trim(r.device_category) <> ''"),
    ("'RESP//mode_category//' || " + _norm("r.mode_category"), "NULL", "trim(r.mode_category) <> ''"),
    *[(f"'RESP//{c}'", f"r.{c}", f"r.{c} IS NOT NULL") for c in
      ["fio2_set", "lpm_set", "peep_set", "tidal_volume_set", "resp_rate_set", "pressure_support_set"]],
    ("'RESP//tracheostomy'", "r.tracheostomy", "r.tracheostomy IS NOT NULL"),
]
EVENTS_RESPIRATORY_Q = "\nUNION ALL\n".join(
    _emit("clif_respiratory_support", "recorded_dttm", code, num, "NULL", cond) for code, num, cond in _RESP_PARTS)

EVENT_STORE_CTE = ("WITH " + STITCH_CTE + "," + _IDX + ",\nstore AS (\n" + "\nUNION ALL\n".join(
    [EVENTS_VITALS_Q, EVENTS_LABS_Q, EVENTS_RESPIRATORY_Q, EVENTS_ASSESSMENTS_Q, EVENTS_MEDS_CONTINUOUS_Q,
     EVENTS_MEDS_INTERMITTENT_Q]) + ")")

EVENTS_VITALS_SQL = "WITH " + STITCH_CTE + "," + _IDX + "\n" + EVENTS_VITALS_Q
EVENTS_LABS_SQL = "WITH " + STITCH_CTE + "," + _IDX + "\n" + EVENTS_LABS_Q
EVENTS_RESPIRATORY_SQL = "WITH " + STITCH_CTE + "," + _IDX + "\n" + EVENTS_RESPIRATORY_Q
EVENTS_ASSESSMENTS_SQL = "WITH " + STITCH_CTE + "," + _IDX + "\n" + EVENTS_ASSESSMENTS_Q
EVENTS_MEDS_CONTINUOUS_SQL = "WITH " + STITCH_CTE + "," + _IDX + "\n" + EVENTS_MEDS_CONTINUOUS_Q
EVENTS_MEDS_INTERMITTENT_SQL = "WITH " + STITCH_CTE + "," + _IDX + "\n" + EVENTS_MEDS_INTERMITTENT_Q
BUILD_EVENT_STORE_SQL = EVENT_STORE_CTE + "\nSELECT * FROM store"

EVENTS_DIAGNOSES_SQL = "WITH " + STITCH_CTE + "," + _IDX + f"""
SELECT i.subject_id, {_local('h.discharge_dttm')} AS time,
       'HOSP_DX//' || trim(d.diagnosis_code_format) || '//' || upper(trim(d.diagnosis_code)) AS code,
       CAST(NULL AS DOUBLE) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value,
       d.hospitalization_id, i.hospitalization_join_id
FROM clif_hospital_diagnosis d JOIN clif_hospitalization h USING (hospitalization_id)
JOIN idx i USING (hospitalization_id)
WHERE h.discharge_dttm IS NOT NULL AND trim(d.diagnosis_code) <> ''"""

CONVERT_DOSE_UNITS_SQL = f"""
WITH rules AS (
  SELECT med_category, from_unit, min((to_unit, factor)) AS r
  FROM dose_unit_rules WHERE factor IS NOT NULL GROUP BY 1, 2)
SELECT m.hospitalization_id, m.admin_dttm, {_norm('m.med_category')} AS med_category,
       CASE WHEN r.r IS NOT NULL THEN m.med_dose * r.r[2] ELSE m.med_dose END AS dose,
       CASE WHEN r.r IS NOT NULL THEN r.r[1] ELSE trim(m.med_dose_unit) END AS dose_unit,
       r.r IS NOT NULL AS converted
FROM clif_medication_admin_continuous m
LEFT JOIN rules r ON r.med_category = {_norm('m.med_category')} AND r.from_unit = trim(m.med_dose_unit)"""


def _code_map(events: str) -> str:
    return f"""
SELECT code, isnum AS is_numeric,
       array_to_string(list_slice(string_split(code, '//'), 1, CASE WHEN isnum THEN 2 ELSE 3 END), '//') AS feature
FROM (SELECT code, bool_or(numeric_value IS NOT NULL) AS isnum FROM {events} WHERE code IS NOT NULL GROUP BY code) c"""


CODE_MAP_SQL = EVENT_STORE_CTE + "\n" + _code_map("store")

BUILD_VOCAB_SQL = EVENT_STORE_CTE + f""",
cm AS ({_code_map('store')})
SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT feature FROM cm) f"""

CODE_REGISTRY_SQL = EVENT_STORE_CTE + """
SELECT code, CAST(NULL AS VARCHAR) AS description,
       CASE WHEN len(string_split(code, '//')) <= 1 THEN CAST([] AS VARCHAR[])
            ELSE list_transform(range(1, len(string_split(code, '//'))),
                                lambda k: array_to_string(list_slice(string_split(code, '//'), 1, k), '//')) END
         AS parent_codes,
       'site-local' AS concept_version, greatest(count(*), 10) AS event_count,
       bool_or(numeric_value IS NOT NULL) AS is_numeric_value, bool_or(text_value IS NOT NULL) AS is_text_value
FROM store WHERE code IS NOT NULL GROUP BY code"""

_MORTALITY_STORE = MORTALITY_CTE + "," + EVENT_STORE_CTE[len("WITH "):].replace(STITCH_CTE + ",", "", 1)

RESTRICT_EVENTS_SQL = _MORTALITY_STORE + """
SELECT * FROM store
WHERE hospitalization_join_id IN (SELECT hospitalization_join_id FROM mortality)"""


def _counts(cohort: str) -> str:
    return f""",
scoped AS (SELECT * FROM store WHERE hospitalization_join_id IN (SELECT hospitalization_join_id FROM {cohort})),
cm AS ({_code_map('scoped')})
SELECT p.prediction_id, cm.feature, count(*) AS n
FROM scoped e JOIN cm USING (code)
JOIN {cohort} p ON p.hospitalization_join_id = e.hospitalization_join_id AND e.time < p.prediction_dttm
WHERE e.time IS NOT NULL
GROUP BY 1, 2"""


POINT_IN_TIME_COUNTS_SQL = _MORTALITY_STORE + _counts("mortality")

_SEPSIS_STORE = SEPSIS_CTE + "," + EVENT_STORE_CTE[len("WITH "):].replace(STITCH_CTE + ",", "", 1)

HOURLY_POINT_IN_TIME_COUNTS_SQL = _SEPSIS_STORE + _counts("sepsis")

ENCOUNTER_SUMMARY_SQL = EVENT_STORE_CTE + "," + ICU_CTE + f""",
icu_hours AS (
  SELECT hospitalization_join_id, sum(epoch_us(lo) - epoch_us(fi)) / 3600000000.0 AS icu_hours
  FROM (SELECT hospitalization_join_id, icu_seq, min(in_dttm) AS fi, max(out_dttm) AS lo FROM icu_b GROUP BY 1, 2) x
  GROUP BY 1),
n_events AS (SELECT hospitalization_join_id, count(*) AS n_events FROM store GROUP BY 1),
base AS (
  SELECT s.hospitalization_join_id, any_value(s.patient_id) AS patient_id, count(*) AS n_stays,
         {_local('min(h.admission_dttm)')} AS first_admission,
         CASE WHEN count(*) FILTER (WHERE h.discharge_dttm IS NULL) = 0 THEN {_local('max(h.discharge_dttm)')} END
           AS last_discharge,
         coalesce(bool_or(lower(trim(h.discharge_category)) = 'expired'), false) AS died
  FROM clif_hospitalization h JOIN stitch s USING (hospitalization_id) GROUP BY 1)
SELECT b.hospitalization_join_id, b.patient_id, b.n_stays, b.first_admission, b.last_discharge,
       coalesce(i.icu_hours, 0.0) AS icu_hours, coalesce(e.n_events, 0) AS n_events, b.died
FROM base b LEFT JOIN icu_hours i USING (hospitalization_join_id) LEFT JOIN n_events e USING (hospitalization_join_id)"""

STREAM_EVENT_APPEND_SQL = EVENTS_VITALS_SQL

STREAM_HOURLY_COUNTS_SQL = SEPSIS_CTE + "," + _IDX + ",\nstore AS (\n" + EVENTS_VITALS_Q + """)
SELECT p.prediction_id, e.code AS feature, count(*) AS n
FROM store e JOIN sepsis p ON p.hospitalization_join_id = e.hospitalization_join_id AND e.time < p.prediction_dttm
WHERE e.time IS NOT NULL AND e.code IS NOT NULL
GROUP BY 1, 2"""


# Registry rows with the smallest description that the site's lookup table has for their code.
CODE_REGISTRY_DESCRIPTIONS_SQL = """
WITH registry AS (""" + CODE_REGISTRY_SQL.strip().rstrip(";") + """),
lookup AS (
    SELECT lower(trim(code, ' \t\n\x0b\f\r')) AS key, min(trim(description, ' \t\n\x0b\f\r')) AS description
    FROM code_descriptions
    WHERE trim(description, ' \t\n\x0b\f\r') <> ''
    GROUP BY 1
)
SELECT r.* REPLACE (l.description AS description)
FROM registry r LEFT JOIN lookup l ON l.key = lower(trim(r.code, ' \t\n\x0b\f\r'))
"""

# Rows inside their stay for each shift of a table's times, one row per table and shift.
CHECK_TIME_ZONE_SQL = """
WITH events AS (
    SELECT 'clif_adt' AS source_table, hospitalization_id, in_dttm AS t FROM clif_adt
    UNION ALL SELECT 'clif_labs', hospitalization_id, lab_result_dttm FROM clif_labs
    UNION ALL SELECT 'clif_medication_admin_continuous', hospitalization_id, admin_dttm FROM clif_medication_admin_continuous
    UNION ALL SELECT 'clif_medication_admin_intermittent', hospitalization_id, admin_dttm FROM clif_medication_admin_intermittent
    UNION ALL SELECT 'clif_vitals', hospitalization_id, recorded_dttm FROM clif_vitals
    UNION ALL SELECT 'clif_respiratory_support', hospitalization_id, recorded_dttm FROM clif_respiratory_support
    UNION ALL SELECT 'clif_patient_assessments', hospitalization_id, recorded_dttm FROM clif_patient_assessments
), usable AS (
    SELECT e.source_table, e.t, h.admission_dttm, h.discharge_dttm
    FROM events e JOIN clif_hospitalization h USING (hospitalization_id)
    WHERE e.t IS NOT NULL AND h.discharge_dttm IS NOT NULL
), counted AS (
    SELECT s.source_table, k.shift_hours, count(u.t) AS n_rows,
           count(*) FILTER (WHERE u.t + to_hours(k.shift_hours) BETWEEN u.admission_dttm AND u.discharge_dttm) AS n_inside
    FROM (SELECT DISTINCT source_table FROM events) s
    CROSS JOIN (SELECT unnest(range(-12, 13))::INT AS shift_hours) k
    LEFT JOIN usable u USING (source_table)
    GROUP BY ALL
)
SELECT source_table, shift_hours, n_rows, n_inside,
       row_number() OVER (PARTITION BY source_table ORDER BY n_inside DESC, abs(shift_hours), shift_hours) = 1 AS best
FROM counted
"""


_PREDICTIONS = "\nUNION ALL\n".join(
    f"SELECT '{task}' AS task, hospitalization_join_id, prediction_dttm, split FROM ({sql})" for task, sql in [
        ("mortality", COHORT_MORTALITY_SQL), ("ltach", COHORT_LTACH_SQL), ("extubation_failure", COHORT_EXTUBATION_SQL),
        ("sepsis", COHORT_SEPSIS_SQL), ("icu_readmission", COHORT_READMISSION_SQL)])


def _traced(table: str, time_col: str, extracted: str) -> str:
    return f"""SELECT '{table}' AS source_table, hospitalization_id AS stay, {_local('r.' + time_col)} AS time, coalesce({extracted}, FALSE) AS extracted
FROM {table} r"""


_TRACED = "\nUNION ALL\n".join([
    _traced("clif_vitals", "recorded_dttm", "trim(r.vital_category) <> ''"),
    _traced("clif_labs", "lab_result_dttm", "trim(r.lab_category) <> ''"),
    _traced("clif_respiratory_support", "recorded_dttm", " OR ".join(f"coalesce({cond}, FALSE)" for _, _, cond in _RESP_PARTS)),
    _traced("clif_patient_assessments", "recorded_dttm",
            f"{_norm('r.assessment_category')} IN ('gcs_total', 'gcs_eye', 'gcs_verbal', 'gcs_motor', 'rass')"),
    _traced("clif_medication_admin_continuous", "admin_dttm", "trim(r.med_category) <> ''"),
    _traced("clif_medication_admin_intermittent", "admin_dttm", "trim(r.med_category) <> ''")])

TRACE_RAW_ROWS_SQL = "WITH " + STITCH_CTE + f""",
predictions AS MATERIALIZED ({_PREDICTIONS}),
traced AS (SELECT row_number() OVER () AS id, * FROM ({_TRACED})),
placed AS (SELECT r.*, s.hospitalization_join_id AS encounter FROM traced r LEFT JOIN stitch s ON r.stay = s.hospitalization_id),
used AS (SELECT r.id, p.task, min(p.split) AS split FROM placed r JOIN predictions p
         ON r.encounter = p.hospitalization_join_id AND r.time < p.prediction_dttm GROUP BY 1, 2)
SELECT t.task, r.source_table,
       CASE WHEN r.stay IS NULL OR r.stay NOT IN (SELECT hospitalization_id FROM clif_hospitalization WHERE hospitalization_id IS NOT NULL)
            THEN 'unknown_stay'
            WHEN r.time IS NULL THEN 'no_time' WHEN NOT r.extracted THEN 'not_extracted'
            WHEN (t.task, r.encounter) NOT IN (SELECT (task, hospitalization_join_id) FROM predictions) THEN 'outside_cohort'
            ELSE coalesce(u.split, 'too_late') END AS fate, count(*) AS n_rows
FROM placed r CROSS JOIN (VALUES ('mortality'), ('ltach'), ('extubation_failure'), ('sepsis'), ('icu_readmission')) t(task)
LEFT JOIN used u ON u.id = r.id AND u.task = t.task
GROUP BY ALL"""
