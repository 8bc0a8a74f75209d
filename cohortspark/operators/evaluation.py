"""Evaluation rows: shipped-model scores reduced per task to its report mode.

* landmark (mortality, ltach): up to twelve rows per stay counting back from its
  last window (lead 0 is the last), so short stays leave the risk set;
* episodic (extubation_failure, icu_readmission): the stay's last scored row;
* peak (sepsis): one row per stay with its highest risk, a screening view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_lower

THRESHOLDS = {"mortality": 0.95, "ltach": 0.5, "extubation_failure": 0.15, "sepsis": 0.1, "icu_readmission": 0.2}
REPORT_MODES = {"mortality": "landmark", "ltach": "landmark", "extubation_failure": "episodic",
                "icu_readmission": "episodic", "sepsis": "peak"}
LANDMARK_TASKS = ["mortality", "ltach"]
EPISODIC_TASKS = ["extubation_failure", "icu_readmission"]
PEAK_TASKS = ["sepsis"]
DEMO = ["sex_category", "race_category", "ethnicity_category"]
N_LANDMARKS = 12


def threshold_of(task_col="task_name") -> F.Column:
    c = F.col(task_col)
    expr = None
    for t, v in THRESHOLDS.items():
        expr = F.when(c == t, F.lit(v)) if expr is None else expr.when(c == t, F.lit(v))
    return expr


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Each score_id once (replayed rows are exact copies)."""
    return scores.dropDuplicates(["score_id"])


def scored_rows(scores: DataFrame) -> DataFrame:
    """Distinct scores with a score and a label."""
    return distinct_scores(scores).filter(F.col("y_prob").isNotNull() & F.col("label").isNotNull())


def stay_profile(hosp: DataFrame, patient: DataFrame, index: DataFrame) -> DataFrame:
    """Per stay (encounter): trimmed lower-case demographics ('unknown' for null) and first-stay age."""
    first = (index.filter(F.col("hospitalization_id") == F.col("hospitalization_join_id"))
             .join(hosp.select("hospitalization_id", "age_at_admission"), "hospitalization_id")
             .select(F.col("hospitalization_join_id").alias("stay_id"), "patient_id", "age_at_admission"))
    pat = patient.select("patient_id", *[trim_lower(c).alias(c) for c in DEMO])
    return first.join(pat, "patient_id", "left").drop("patient_id")


def with_stays(rows: DataFrame, index: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach stay_id (the encounter; unknown stays are their own) and its demographics."""
    idx = index.select("hospitalization_id", F.col("hospitalization_join_id").alias("_jid"))
    r = (rows.join(idx, "hospitalization_id", "left")
         .withColumn("stay_id", F.coalesce("_jid", "hospitalization_id")).drop("_jid"))
    r = r.join(profile, "stay_id", "left")
    return r.select("*", *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"_{c}") for c in DEMO]) \
        .drop(*DEMO).withColumnsRenamed({f"_{c}": c for c in DEMO})


def episodic_view(rows: DataFrame) -> DataFrame:
    """Per (task, stay): the row with the latest prediction time (ties: larger score_id)."""
    last = (rows.filter(F.col("task_name").isin(EPISODIC_TASKS))
            .groupBy("task_name", "stay_id")
            .agg(F.max(F.struct("prediction_dttm", "score_id", "y_prob", "label", "sex_category", "race_category",
                                "ethnicity_category", "age_at_admission")).alias("_r")))
    return last.select("task_name", "stay_id", "_r.score_id", "_r.y_prob", "_r.label", "_r.sex_category",
                       "_r.race_category", "_r.ethnicity_category", "_r.age_at_admission")


def landmark_view(rows: DataFrame, n_landmarks: int = N_LANDMARKS) -> DataFrame:
    """Rows ranked back from each stay's last window; lead = rank - 1, kept below ``n_landmarks``."""
    w = Window.partitionBy("task_name", "stay_id").orderBy(F.col("prediction_dttm").desc(), F.col("score_id").desc())
    return (rows.filter(F.col("task_name").isin(LANDMARK_TASKS))
            .withColumn("lead", (F.row_number().over(w) - 1).cast("int"))
            .filter(F.col("lead") < n_landmarks)
            .select("task_name", "stay_id", "lead", "score_id", "prediction_dttm", "y_prob", "label", *DEMO,
                    "age_at_admission"))


def peak_view(rows: DataFrame) -> DataFrame:
    """Per sepsis stay: highest score, highest label and number of scored windows."""
    return (rows.filter(F.col("task_name").isin(PEAK_TASKS))
            .groupBy("task_name", "stay_id", *DEMO, "age_at_admission")
            .agg(F.max("y_prob").alias("y_prob"), F.max("label").alias("label"),
                 F.count(F.lit(1)).alias("n_windows"))
            .select("task_name", "stay_id", "y_prob", "label", "n_windows", *DEMO, "age_at_admission"))


def evaluation_rows(rows: DataFrame) -> DataFrame:
    cols = ["task_name", "lead", "stay_id", "y_prob", "label", *DEMO, "age_at_admission"]
    lm = landmark_view(rows).select(*cols)
    ep = episodic_view(rows).withColumn("lead", F.lit(0)).select(*cols)
    pk = peak_view(rows).withColumn("lead", F.lit(0)).select(*cols)
    return lm.unionByName(ep).unionByName(pk)
