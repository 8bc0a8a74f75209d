"""Reference SQL (DuckDB dialect) for the report jobs, used to test them.

Curve and AUROC references are brute force (all positive-negative pairs, every
distinct score against every row), so they check the distributed running sums
rather than restate them.
"""

from .cohort_sql import STITCH_CTE

THRESHOLD_CASE = ("CASE task_name WHEN 'mortality' THEN 0.95 WHEN 'ltach' THEN 0.5 WHEN 'extubation_failure' "
                  "THEN 0.15 WHEN 'sepsis' THEN 0.1 WHEN 'icu_readmission' THEN 0.2 END")

SCORED_CTE = """
scored AS (
  SELECT score_id, task_name, hospitalization_id, prediction_dttm, y_prob, label
  FROM (SELECT *, row_number() OVER (PARTITION BY score_id) AS rn FROM risk_scores) r
  WHERE rn = 1 AND y_prob IS NOT NULL AND label IS NOT NULL)"""

ROWS_CTE = STITCH_CTE + "," + SCORED_CTE + """,
prof AS (
  SELECT s.hospitalization_join_id AS stay_id, h.age_at_admission,
         lower(trim(p.sex_category)) AS sex_category, lower(trim(p.race_category)) AS race_category,
         lower(trim(p.ethnicity_category)) AS ethnicity_category
  FROM stitch s JOIN clif_hospitalization h USING (hospitalization_id)
  LEFT JOIN clif_patient p ON p.patient_id = s.patient_id
  WHERE s.hospitalization_id = s.hospitalization_join_id),
srows AS (
  SELECT r.task_name, coalesce(s.hospitalization_join_id, r.hospitalization_id) AS stay_id, r.score_id,
         r.prediction_dttm, r.y_prob, r.label,
         coalesce(pf.sex_category, 'unknown') AS sex_category, coalesce(pf.race_category, 'unknown') AS race_category,
         coalesce(pf.ethnicity_category, 'unknown') AS ethnicity_category, pf.age_at_admission
  FROM scored r LEFT JOIN stitch s USING (hospitalization_id)
  LEFT JOIN prof pf ON pf.stay_id = coalesce(s.hospitalization_join_id, r.hospitalization_id)),
episodic AS (
  SELECT task_name, stay_id, x.score_id, x.y_prob, x.label, x.sex_category, x.race_category, x.ethnicity_category,
         x.age_at_admission
  FROM (SELECT task_name, stay_id, arg_max(srows, (prediction_dttm, score_id)) AS x FROM srows
        WHERE task_name IN ('extubation_failure', 'icu_readmission') GROUP BY 1, 2) e),
landmark AS (
  SELECT task_name, stay_id, CAST(rk - 1 AS INTEGER) AS lead, score_id, prediction_dttm, y_prob, label,
         sex_category, race_category, ethnicity_category, age_at_admission
  FROM (SELECT *, row_number() OVER (PARTITION BY task_name, stay_id
                                     ORDER BY prediction_dttm DESC, score_id DESC) AS rk
        FROM srows WHERE task_name IN ('mortality', 'ltach')) l
  WHERE rk <= 12),
peak AS (
  SELECT task_name, stay_id, max(y_prob) AS y_prob, max(label) AS label, count(*) AS n_windows,
         sex_category, race_category, ethnicity_category, age_at_admission
  FROM srows WHERE task_name = 'sepsis' GROUP BY task_name, stay_id, sex_category, race_category,
                                                   ethnicity_category, age_at_admission),
ev AS (
  SELECT task_name, lead, stay_id, y_prob, label, sex_category, race_category, ethnicity_category, age_at_admission
  FROM landmark
  UNION ALL SELECT task_name, 0, stay_id, y_prob, label, sex_category, race_category, ethnicity_category,
                   age_at_admission FROM episodic
  UNION ALL SELECT task_name, 0, stay_id, y_prob, label, sex_category, race_category, ethnicity_category,
                   age_at_admission FROM peak),
ns AS (SELECT * FROM ev WHERE task_name <> 'sepsis')"""

_W = "WITH " + ROWS_CTE

THRESHOLD_PREDICTIONS_SQL = "WITH " + SCORED_CTE.replace(
    "WHERE rn = 1 AND y_prob IS NOT NULL AND label IS NOT NULL", "WHERE rn = 1") + """
SELECT score_id, task_name, hospitalization_id, prediction_dttm, y_prob, label,
       CASE WHEN y_prob IS NULL THEN NULL WHEN y_prob >= 0.5 THEN 1 ELSE 0 END AS y_pred
FROM scored"""

AUROC_SQL = "WITH " + SCORED_CTE + """,
pairs AS (
  SELECT p.task_name, sum(CASE WHEN p.y_prob > q.y_prob THEN 1.0 WHEN p.y_prob = q.y_prob THEN 0.5 ELSE 0.0 END) AS u
  FROM scored p JOIN scored q ON p.task_name = q.task_name AND p.label = 1 AND q.label <> 1 GROUP BY 1),
cnt AS (SELECT task_name, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos FROM scored GROUP BY 1)
SELECT c.task_name, c.n, c.n_pos,
       CASE WHEN c.n_pos > 0 AND c.n > c.n_pos THEN p.u / (c.n_pos * (c.n - c.n_pos)) END AS auroc
FROM cnt c LEFT JOIN pairs p USING (task_name)"""

EPISODIC_VIEW_SQL = _W + "\nSELECT * FROM episodic"
LANDMARK_VIEW_SQL = _W + "\nSELECT * FROM landmark"
PEAK_VIEW_SQL = _W + "\nSELECT * FROM peak"
EVALUATION_ROWS_SQL = _W + "\nSELECT * FROM ev"


def _group_auroc(src: str, g: str) -> str:
    """Brute-force AUROC per group ``g`` (comma list) over ``src``."""
    on = " AND ".join(f"p.{c} = q.{c}" for c in g.split(", "))
    pg = ", ".join(f"p.{c}" for c in g.split(", "))
    return f"""
SELECT c.*, CASE WHEN c.n_pos > 0 AND c.n > c.n_pos THEN pr.u / (c.n_pos * (c.n - c.n_pos)) END AS auroc
FROM (SELECT {g}, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos FROM {src} GROUP BY {g}) c
LEFT JOIN (SELECT {pg}, sum(CASE WHEN p.y_prob > q.y_prob THEN 1.0 WHEN p.y_prob = q.y_prob THEN 0.5 ELSE 0.0 END) AS u
           FROM {src} p JOIN {src} q ON {on} AND p.label = 1 AND q.label <> 1 GROUP BY {pg}) pr USING ({g})"""


_POINTS = """,
pts AS (
  SELECT d.task_name, d.lead, d.y_prob AS threshold,
         count(*) FILTER (WHERE e.label = 1 AND e.y_prob >= d.y_prob) AS tp,
         count(*) FILTER (WHERE e.label <> 1 AND e.y_prob >= d.y_prob) AS fp,
         count(*) FILTER (WHERE e.label = 1 AND e.y_prob = d.y_prob) AS pos_at,
         count(*) FILTER (WHERE e.label = 1) AS P, count(*) FILTER (WHERE e.label <> 1) AS N
  FROM (SELECT DISTINCT task_name, lead, y_prob FROM ev) d JOIN ev e USING (task_name, lead)
  GROUP BY 1, 2, 3)"""

ROC_CURVE_SQL = _W + _POINTS + """
SELECT task_name, lead, threshold, tp, fp, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM pts"""

PR_CURVE_SQL = _W + _POINTS + """
SELECT task_name, lead, threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall,
       P / (P + N) AS baseline
FROM pts"""

_AP = _POINTS + """,
ap AS (
  SELECT task_name, lead, max(P) AS P, max(N) AS N,
         CASE WHEN max(P) > 0 THEN sum(pos_at / P * (tp / (tp + fp))) END AS ap
  FROM pts GROUP BY 1, 2)"""

AUPRC_SQL = _W + _AP + """
SELECT task_name, lead, P + N AS n, P AS n_pos, ap, P / (P + N) AS prevalence,
       CASE WHEN P > 0 THEN ap / (P / (P + N)) END AS lift
FROM ap"""

DISCRIMINATION_BY_LEAD_SQL = _W + _AP + ",\nau AS (" + _group_auroc("ev", "task_name, lead") + """)
SELECT task_name, lead, au.n,
       CASE WHEN sup THEN NULL ELSE au.n_pos END AS n_pos, CASE WHEN sup THEN NULL ELSE au.auroc END AS auroc,
       CASE WHEN sup THEN NULL ELSE ap.ap END AS ap,
       CASE WHEN sup THEN NULL WHEN ap.P > 0 THEN ap.ap / (ap.P / (ap.P + ap.N)) END AS lift, sup AS suppressed
FROM (SELECT *, n_pos < 10 OR n - n_pos < 10 AS sup FROM au) au JOIN ap USING (task_name, lead)"""

OPERATING_POINT_SQL = _W + f""",
op AS (
  SELECT task_name, lead, max({THRESHOLD_CASE}) AS threshold,
         count(*) FILTER (WHERE y_prob >= {THRESHOLD_CASE} AND label = 1) AS tp,
         count(*) FILTER (WHERE y_prob >= {THRESHOLD_CASE} AND label <> 1) AS fp,
         count(*) FILTER (WHERE y_prob < {THRESHOLD_CASE} AND label <> 1) AS tn,
         count(*) FILTER (WHERE y_prob < {THRESHOLD_CASE} AND label = 1) AS fn
  FROM ev GROUP BY 1, 2)
SELECT task_name, lead, threshold, tp, fp, tn, fn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
       CASE WHEN task_name = 'sepsis' AND tp > 0 THEN (tp + fp) / tp END AS nne
FROM op"""

_BINS = """,
bins AS (
  SELECT task_name, lead, CAST(least(floor(y_prob * 10), 9) AS INTEGER) AS bin, count(*) AS n,
         avg(label) AS observed, avg(y_prob) AS expected
  FROM ns GROUP BY 1, 2, 3),
rb AS (
  SELECT *, sum(n * abs(observed - expected)) OVER (PARTITION BY task_name, lead)
              / sum(n) OVER (PARTITION BY task_name, lead) AS ece,
         sum(n) OVER (PARTITION BY task_name, lead) AS group_n
  FROM bins)"""

RELIABILITY_BINS_SQL = _W + _BINS + "\nSELECT task_name, lead, bin, n, observed, expected, ece FROM rb"

SUPPRESS_SMALL_CELLS_SQL = _W + _BINS + """
SELECT task_name, lead, bin, CASE WHEN n < 10 THEN NULL ELSE n END AS n,
       CASE WHEN n < 10 THEN NULL ELSE observed END AS observed,
       CASE WHEN n < 10 THEN NULL ELSE expected END AS expected,
       CASE WHEN group_n < 10 THEN NULL ELSE ece END AS ece, n < 10 AS suppressed
FROM rb"""

CALIBRATION_SUMMARY_SQL = _W + """
SELECT task_name, lead, count(*) AS n, avg(label) AS prevalence, avg(y_prob) AS mean_p,
       avg((y_prob - label) * (y_prob - label)) AS brier,
       CASE WHEN sum(y_prob) <> 0 THEN sum(label) / sum(y_prob) END AS oe_ratio
FROM ns GROUP BY 1, 2"""

DECISION_CURVE_SQL = _W + """,
tg AS (SELECT i / 100.0 AS t FROM range(1, 100) r(i)),
agg AS (
  SELECT g.task_name, g.lead, tg.t, count(*) AS n, count(*) FILTER (WHERE g.label = 1) AS P,
         count(*) FILTER (WHERE g.label = 1 AND g.y_prob >= tg.t) AS tp,
         count(*) FILTER (WHERE g.label <> 1 AND g.y_prob >= tg.t) AS fp
  FROM ns g, tg GROUP BY 1, 2, 3)
SELECT task_name, lead, t, tp / n - fp / n * t / (1 - t) AS nb_model,
       P / n - (1 - P / n) * t / (1 - t) AS nb_all, 0.0 AS nb_none
FROM agg"""

_FAIR = f""",
lng AS (
  SELECT task_name, lead, y_prob, label, {THRESHOLD_CASE} AS thr, a.attribute, a.subgroup
  FROM ev, LATERAL (VALUES ('sex_category', sex_category), ('race_category', race_category),
                           ('ethnicity_category', ethnicity_category),
                           ('age_band', CASE WHEN age_at_admission IS NULL THEN 'unknown'
                                             WHEN age_at_admission < 40 THEN '18-39'
                                             WHEN age_at_admission < 60 THEN '40-59'
                                             WHEN age_at_admission < 80 THEN '60-79' ELSE '80+' END))
       a(attribute, subgroup)),
au AS ({_group_auroc('lng', 'task_name, lead, attribute, subgroup')}),
th AS (
  SELECT task_name, lead, attribute, subgroup,
         count(*) FILTER (WHERE y_prob >= thr AND label = 1) AS tp,
         count(*) FILTER (WHERE y_prob >= thr AND label <> 1) AS fp,
         count(*) FILTER (WHERE y_prob < thr AND label = 1) AS fn
  FROM lng GROUP BY 1, 2, 3, 4),
fm AS (
  SELECT au.task_name, au.lead, au.attribute, au.subgroup, au.n, au.n_pos, au.auroc,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv
  FROM au JOIN th USING (task_name, lead, attribute, subgroup) WHERE au.n >= 10)"""

FAIRNESS_METRICS_SQL = _W + _FAIR + "\nSELECT * FROM fm"

FAIRNESS_GAPS_SQL = _W + _FAIR + """
SELECT task_name, lead, attribute, metric, count(v) AS n_subgroups,
       CASE WHEN count(v) >= 2 THEN max(v) - min(v) END AS gap
FROM (SELECT task_name, lead, attribute, 'auroc' AS metric, auroc AS v FROM fm
      UNION ALL SELECT task_name, lead, attribute, 'sensitivity', sensitivity FROM fm
      UNION ALL SELECT task_name, lead, attribute, 'ppv', ppv FROM fm) x
GROUP BY 1, 2, 3, 4"""

_LM = f""",
lmo AS (
  SELECT *, max(label) OVER (PARTITION BY task_name, stay_id) AS outcome, y_prob >= {THRESHOLD_CASE} AS alert
  FROM landmark)"""

LEAD_TIME_SENSITIVITY_SQL = _W + _LM + """
SELECT task_name, lead, count(*) AS n_pos_stays, count(*) FILTER (WHERE alert) AS detected,
       count(*) FILTER (WHERE alert) / count(*) AS sensitivity
FROM lmo WHERE outcome = 1 GROUP BY 1, 2"""

MEDIAN_LEAD_TIME_SQL = _W + _LM + """
SELECT t.task_name, coalesce(p.n_pos_stays, 0) AS n_pos_stays, coalesce(p.n_detected, 0) AS n_detected,
       p.median_lead
FROM (SELECT DISTINCT task_name FROM lmo) t
LEFT JOIN (SELECT task_name, count(*) AS n_pos_stays, count(lt) AS n_detected,
                  CAST(median(lt) AS DOUBLE) AS median_lead
           FROM (SELECT task_name, stay_id, max(CASE WHEN alert THEN lead END) AS lt
                 FROM lmo WHERE outcome = 1 GROUP BY 1, 2) s
           GROUP BY 1) p USING (task_name)"""

RISK_TRAJECTORY_SQL = _W + _LM + """
SELECT task_name, lead, CAST(outcome AS INTEGER) AS outcome, count(DISTINCT stay_id) AS n_stays, avg(y_prob) AS mean_risk
FROM lmo GROUP BY 1, 2, 3"""

STREAM_SCORE_MONITOR_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id) AS rn FROM risk_scores) r WHERE rn = 1)
SELECT task_name, model_version, CAST(prediction_dttm AS DATE) AS score_date, count(*) AS n_scores,
       count(*) FILTER (WHERE y_prob IS NULL) AS n_null, avg(y_prob) AS mean_y_prob,
       count(*) FILTER (WHERE epoch_us(timezone('America/Chicago', scored_at)) - epoch_us(prediction_dttm)
                              > 86400000000) AS n_late
FROM s GROUP BY 1, 2, 3"""
