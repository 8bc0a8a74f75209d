"""Reference SQL (DuckDB dialect) for the cohort jobs, used to test them.

Each constant is a complete query over the raw tables registered as views under
their own names. Fragments are shared through the WITH clauses below.
"""

ZONE = "America/Chicago"


def _norm(x: str) -> str:
    return f"regexp_replace(lower(trim({x})), '[ -]+', '_', 'g')"


def _local(x: str) -> str:
    return f"timezone('{ZONE}', {x})"


STITCH_CTE = """
stitch AS (
  SELECT hospitalization_id,
         first_value(hospitalization_id) OVER (PARTITION BY patient_id, blk
                                               ORDER BY admission_dttm, hospitalization_id) AS hospitalization_join_id,
         patient_id
  FROM (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR epoch_us(admission_dttm) - prev_end > 21600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY patient_id ORDER BY admission_dttm, hospitalization_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
    FROM (
      SELECT *, max(coalesce(epoch_us(discharge_dttm), 9223372036854775807))
                  OVER (PARTITION BY patient_id ORDER BY admission_dttm, hospitalization_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM clif_hospitalization) a) b)"""

ICU_CTE = f"""
icu_rows AS (
  SELECT DISTINCT hospitalization_id, in_dttm, out_dttm, location_category, is_planned
  FROM clif_adt
  WHERE {_norm('location_category')} = 'icu' AND in_dttm IS NOT NULL AND out_dttm IS NOT NULL AND in_dttm < out_dttm
    AND hospitalization_id IN (SELECT hospitalization_id FROM clif_hospitalization)),
icu_b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(in_dttm) > prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY hospitalization_join_id ORDER BY in_dttm, out_dttm
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS icu_seq
  FROM (
    SELECT s.hospitalization_join_id, r.*,
           max(epoch_us(r.out_dttm)) OVER (PARTITION BY s.hospitalization_join_id ORDER BY r.in_dttm, r.out_dttm
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM icu_rows r JOIN stitch s USING (hospitalization_id)) x),
icu AS (
  SELECT hospitalization_join_id, CAST(icu_seq AS INTEGER) AS icu_seq,
         {_local('min(in_dttm)')} AS icu_in, {_local('max(out_dttm)')} AS icu_out,
         coalesce(bool_or(coalesce(is_planned, false)) FILTER (WHERE in_dttm = g_in), false) AS is_planned
  FROM (SELECT *, min(in_dttm) OVER (PARTITION BY hospitalization_join_id, icu_seq) AS g_in FROM icu_b) y
  GROUP BY 1, 2)"""

DAILY_CTE = """
daily AS (
  SELECT DISTINCT hospitalization_join_id, t AS prediction_dttm
  FROM (SELECT hospitalization_join_id, icu_in, icu_out,
               unnest(generate_series(CAST(CAST(icu_in AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR, icu_out,
                                      INTERVAL 1 DAY)) AS t
        FROM icu) g
  WHERE t >= icu_in AND t < icu_out)"""

HOURLY_CTE = f"""
bounds AS (
  SELECT s.hospitalization_join_id, {_local('min(h.admission_dttm)')} AS st, {_local('max(h.discharge_dttm)')} AS en,
         count(*) FILTER (WHERE h.discharge_dttm IS NULL) AS n_open
  FROM clif_hospitalization h JOIN stitch s USING (hospitalization_id) GROUP BY 1),
hourly AS (
  SELECT hospitalization_join_id, t AS prediction_dttm
  FROM (SELECT hospitalization_join_id, st, en,
               unnest(generate_series(date_trunc('hour', st), en, INTERVAL 1 HOUR)) AS t
        FROM bounds WHERE n_open = 0) g
  WHERE t >= st AND t < en)"""

MEMBERS_CTE = f"""
members AS (
  SELECT s.hospitalization_join_id, h.hospitalization_id, {_local('h.admission_dttm')} AS adm, h.age_at_admission
  FROM clif_hospitalization h JOIN stitch s USING (hospitalization_id)),
enc_patient AS (SELECT DISTINCT hospitalization_join_id, patient_id FROM stitch),
demo AS (
  SELECT patient_id, {_norm('sex_category')} AS sex_category, {_norm('race_category')} AS race_category,
         {_norm('ethnicity_category')} AS ethnicity_category
  FROM clif_patient)"""


def keys_cte(name: str, grid: str, number_windows: bool = True) -> str:
    """Decorate grid rows (hospitalization_join_id, prediction_dttm, ...) with keys and demographics."""
    wn = ("row_number() OVER (PARTITION BY p.hospitalization_join_id ORDER BY p.prediction_dttm)"
          if number_windows else "1")
    return f"""
{name}_pick AS (
  SELECT g.*, m.hospitalization_id AS mh,
         row_number() OVER (PARTITION BY g.hospitalization_join_id, g.prediction_dttm
                            ORDER BY m.adm DESC, m.hospitalization_id DESC) AS rn
  FROM {grid} g LEFT JOIN members m
    ON m.hospitalization_join_id = g.hospitalization_join_id AND m.adm <= g.prediction_dttm),
{name}_w AS (
  SELECT p.*, coalesce(p.mh, p.hospitalization_join_id) AS hospitalization_id,
         CAST({wn} AS INTEGER) AS window_number
  FROM {name}_pick p WHERE rn = 1),
{name} AS (
  SELECT w.hospitalization_join_id || '-' || w.hospitalization_id || '-' || e.patient_id || '-'
           || CAST(w.window_number AS VARCHAR) AS prediction_id,
         w.* EXCLUDE (mh, rn, hospitalization_id), w.hospitalization_id, m.age_at_admission,
         d.sex_category, d.race_category, d.ethnicity_category
  FROM {name}_w w JOIN enc_patient e USING (hospitalization_join_id)
  LEFT JOIN members m ON m.hospitalization_id = w.hospitalization_id
  LEFT JOIN demo d ON d.patient_id = e.patient_id)"""


def split_cte(name: str, rows: str) -> str:
    return f"""
{name} AS (
  SELECT hospitalization_join_id,
         CASE WHEN row_number() OVER (ORDER BY first_prediction_dttm, hospitalization_join_id)
                   <= floor(0.75 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split,
         first_prediction_dttm
  FROM (SELECT hospitalization_join_id, min(prediction_dttm) AS first_prediction_dttm FROM {rows} GROUP BY 1) f)"""


def _cohort_select(keys: str, split: str, label: str) -> str:
    return f"""SELECT k.prediction_id, k.hospitalization_id, k.hospitalization_join_id, k.prediction_dttm,
       CAST({label} AS INTEGER) AS {label}, s.split, k.age_at_admission, k.sex_category, k.race_category,
       k.ethnicity_category, k.window_number
FROM {keys} k JOIN {split} s USING (hospitalization_join_id)"""


DIED_CTE = f"""
died AS (
  SELECT s.hospitalization_join_id,
         max(CASE WHEN {_norm('h.discharge_category')} = 'expired' THEN 1 ELSE 0 END) AS label_mortality
  FROM clif_hospitalization h JOIN stitch s USING (hospitalization_id) GROUP BY 1)"""

MORTALITY_CTE = ("WITH " + STITCH_CTE + "," + ICU_CTE + "," + DAILY_CTE + "," + MEMBERS_CTE + ","
                 + keys_cte("kd", "daily") + "," + split_cte("sd", "daily") + "," + DIED_CTE + """,
mortality AS (
  SELECT k.*, d.label_mortality FROM kd k JOIN died d USING (hospitalization_join_id))""")

STITCH_ENCOUNTERS_SQL = "WITH " + STITCH_CTE + "\nSELECT * FROM stitch"

ICU_SEGMENTS_SQL = "WITH " + STITCH_CTE + "," + ICU_CTE + "\nSELECT * FROM icu"

DAILY_GRID_SQL = "WITH " + STITCH_CTE + "," + ICU_CTE + "," + DAILY_CTE + "\nSELECT * FROM daily"

HOURLY_GRID_SQL = "WITH " + STITCH_CTE + "," + HOURLY_CTE + "\nSELECT * FROM hourly"

BLOCK_SPLIT_SQL = ("WITH " + STITCH_CTE + "," + ICU_CTE + "," + DAILY_CTE + "," + split_cte("sd", "daily")
                   + "\nSELECT * FROM sd")

PREDICTION_KEYS_SQL = ("WITH " + STITCH_CTE + "," + ICU_CTE + "," + DAILY_CTE + "," + MEMBERS_CTE + ","
                       + keys_cte("kd", "daily") + """
SELECT prediction_id, hospitalization_id, hospitalization_join_id, prediction_dttm, window_number,
       age_at_admission, sex_category, race_category, ethnicity_category FROM kd""")

COHORT_MORTALITY_SQL = MORTALITY_CTE + "\n" + _cohort_select("mortality", "sd", "label_mortality")

COHORT_LTACH_SQL = MORTALITY_CTE + f""",
last_stay AS (
  SELECT s.hospitalization_join_id,
         arg_max({_norm('h.discharge_category')},
                 (coalesce(epoch_us(h.discharge_dttm), 9223372036854775807), h.hospitalization_id)) AS cat
  FROM clif_hospitalization h JOIN stitch s USING (hospitalization_id) GROUP BY 1),
ltach AS (
  SELECT m.*, CASE WHEN l.cat = 'long_term_care_hospital_(ltach)' THEN 1 ELSE 0 END AS label_ltach
  FROM mortality m JOIN last_stay l USING (hospitalization_join_id))
""" + _cohort_select("ltach", "sd", "label_ltach")

ONSET_CTE = f"""
onset AS (
  SELECT s.hospitalization_join_id, min({_local('m.admin_dttm')}) AS onset_dttm,
         arg_min({_norm('m.med_category')}, ({_local('m.admin_dttm')}, {_norm('m.med_category')})) AS onset_drug
  FROM clif_medication_admin_intermittent m JOIN stitch s USING (hospitalization_id)
  WHERE {_norm('m.med_group')} = 'antibiotic' AND {_norm('m.mar_action_name')} = 'given'
    AND m.admin_dttm IS NOT NULL
  GROUP BY 1)"""

ANTIBIOTIC_ONSET_SQL = "WITH " + STITCH_CTE + "," + ONSET_CTE + "\nSELECT * FROM onset"

SEPSIS_CTE = ("WITH " + STITCH_CTE + "," + HOURLY_CTE + "," + MEMBERS_CTE + "," + ONSET_CTE + ","
              + keys_cte("kh", "hourly") + """,
sep AS (
  SELECT k.*, CASE WHEN o.onset_dttm IS NOT NULL AND o.onset_dttm > k.prediction_dttm
                        AND o.onset_dttm <= k.prediction_dttm + INTERVAL 6 HOUR THEN 1 ELSE 0 END AS label_sepsis_6h
  FROM kh k LEFT JOIN onset o USING (hospitalization_join_id)
  WHERE o.onset_dttm IS NULL OR k.prediction_dttm < o.onset_dttm),""" + split_cte("ss", "sep") + """,
sepsis AS (
""" + _cohort_select("sep", "ss", "label_sepsis_6h") + ")")

COHORT_SEPSIS_SQL = SEPSIS_CTE + "\nSELECT * FROM sepsis"

COHORT_EXTUBATION_SQL = ("WITH " + STITCH_CTE + "," + MEMBERS_CTE + f""",
resp AS (
  SELECT DISTINCT r.* FROM clif_respiratory_support r
  WHERE r.recorded_dttm IS NOT NULL AND r.device_category IS NOT NULL
    AND r.hospitalization_id IN (SELECT hospitalization_id FROM clif_hospitalization)),
rows AS (
  SELECT s.hospitalization_join_id, {_local('r.recorded_dttm')} AS t, {_norm('r.device_category')} AS d
  FROM resp r JOIN stitch s USING (hospitalization_id)),
steps AS (
  SELECT hospitalization_join_id, min(t) AS prediction_dttm
  FROM (SELECT *, lag(d) OVER (PARTITION BY hospitalization_join_id ORDER BY t, d) AS prev FROM rows) x
  WHERE d <> 'imv' AND prev = 'imv' GROUP BY 1),
ext AS (
  SELECT st.*, CASE WHEN EXISTS (SELECT 1 FROM rows r WHERE r.hospitalization_join_id = st.hospitalization_join_id
                                 AND r.d = 'imv' AND r.t > st.prediction_dttm
                                 AND r.t <= st.prediction_dttm + INTERVAL 24 HOUR) THEN 1 ELSE 0 END
              AS label_extubation_failure_24h
  FROM steps st),""" + keys_cte("ke", "ext", False) + "," + split_cte("se", "ext") + "\n"
                         + _cohort_select("ke", "se", "label_extubation_failure_24h"))

COHORT_READMISSION_SQL = ("WITH " + STITCH_CTE + "," + ICU_CTE + "," + MEMBERS_CTE + """,
readm AS (
  SELECT hospitalization_join_id, max(CASE WHEN icu_seq = 1 THEN icu_out END) AS prediction_dttm,
         max(CASE WHEN icu_seq > 1 AND NOT is_planned THEN 1 ELSE 0 END) AS label_icu_readmission
  FROM icu GROUP BY 1 HAVING max(CASE WHEN icu_seq = 1 THEN 1 ELSE 0 END) = 1),""" + keys_cte("kr", "readm", False)
                          + "," + split_cte("sr", "readm") + "\n"
                          + _cohort_select("kr", "sr", "label_icu_readmission"))

LOCALIZE_TIME_SQL = f"""
SELECT hospitalization_id, recorded_dttm, {_local('recorded_dttm')} AS local_dttm FROM clif_vitals"""

ATTACH_ENCOUNTER_SQL = "WITH " + STITCH_CTE + """
SELECT l.hospitalization_id, l.lab_result_dttm, l.lab_category, l.lab_value,
       CASE WHEN l.hospitalization_id IS NULL THEN NULL
            ELSE coalesce(s.hospitalization_join_id, l.hospitalization_id) END AS hospitalization_join_id
FROM clif_labs l LEFT JOIN stitch s USING (hospitalization_id)"""

EXPAND_MEMBERS_SQL = "WITH " + STITCH_CTE + """
SELECT DISTINCT coalesce(s.hospitalization_id, r.hospitalization_id) AS hospitalization_id
FROM (SELECT DISTINCT hospitalization_id FROM risk_scores) r
LEFT JOIN stitch s ON s.hospitalization_join_id = r.hospitalization_id"""

DATE_SPLIT_SQL = "WITH " + STITCH_CTE + "," + ICU_CTE + "," + DAILY_CTE + """
SELECT hospitalization_join_id,
       CASE WHEN CAST(first AS DATE) <= DATE '2024-04-30' THEN 'train' ELSE 'test' END AS split
FROM (SELECT hospitalization_join_id, min(prediction_dttm) AS first FROM daily GROUP BY 1) f
WHERE CAST(first AS DATE) <= DATE '2024-04-30' OR CAST(first AS DATE) >= DATE '2024-06-01'"""
