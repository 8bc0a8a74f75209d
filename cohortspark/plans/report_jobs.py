"""Report jobs over shipped-model scores: evaluation views, discrimination,
calibration, decision curves, fairness, lead time, intervals and metadata."""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..operators import encounters as E
from ..operators import evaluation as EV
from ..operators import metrics as M
from ..operators import recalibration as RC
from ..session import checkpoint
from ..sources.store import ID_COLUMNS, write_text
from .cohort_jobs import shareable_root
from .context import Site

G = ["task_name", "lead"]
NON_SEPSIS = ["mortality", "ltach", "extubation_failure", "icu_readmission"]
# Age bands for fairness: (exclusive upper bound, label), the last band open-ended; the lowest band also takes younger ages.
AGE_BANDS = [(40, "18-39"), (60, "40-59"), (80, "60-79"), (None, "80+")]
# Label rules of the tasks, hashed into each report so sites can check they pooled like with like.
TASK_DEFINITIONS = {
    "mortality": "daily 07:00 ICU predictions; label: any encounter member discharged expired",
    "ltach": "daily 07:00 ICU predictions; label: last member discharged to long-term acute care",
    "extubation_failure": "first step-down from imv; label: imv again within (t, t+24h]",
    "sepsis": "hourly predictions before onset; label: first given antibiotic within (t, t+6h]",
    "icu_readmission": "first ICU exit; label: later unplanned ICU interval in the encounter",
}


def scored(site: Site) -> DataFrame:
    t = site.tables
    profile = EV.stay_profile(t.hospitalization, t.patient, site.index)
    return EV.with_stays(EV.scored_rows(t.risk_scores), site.index, profile)


def eval_rows(spark, site_dir) -> DataFrame:
    return EV.evaluation_rows(scored(Site(spark, site_dir)))


def _non_sepsis(spark, site_dir):
    return eval_rows(spark, site_dir).filter(F.col("task_name").isin(NON_SEPSIS))


def threshold_predictions(spark, site_dir):
    """0/1 predictions at 0.5 (whatever the task's clinical threshold), label passed through."""
    s = EV.distinct_scores(Site(spark, site_dir).tables.risk_scores)
    return s.select("score_id", "task_name", "hospitalization_id", "prediction_dttm", "y_prob", "label",
                    F.when(F.col("y_prob").isNotNull(), (F.col("y_prob") >= 0.5).cast("int")).alias("y_pred"))


def auroc(spark, site_dir):
    rows = EV.scored_rows(Site(spark, site_dir).tables.risk_scores)
    return M.auroc(rows, ["task_name"])


def auroc_binned(spark, site_dir):
    """Approximate AUROC from scores in bins of equally many rows, for dashboards over very many rows."""
    rows = EV.scored_rows(Site(spark, site_dir).tables.risk_scores)
    return M.binned_auroc(rows, ["task_name"])


def episodic_view(spark, site_dir):
    return EV.episodic_view(scored(Site(spark, site_dir)))


def landmark_view(spark, site_dir):
    return EV.landmark_view(scored(Site(spark, site_dir)))


def peak_view(spark, site_dir):
    return EV.peak_view(scored(Site(spark, site_dir)))


def evaluation_rows(spark, site_dir):
    return eval_rows(spark, site_dir)


def roc_curve(spark, site_dir):
    return M.roc_curve(eval_rows(spark, site_dir), G)


def pr_curve(spark, site_dir):
    return M.pr_curve(eval_rows(spark, site_dir), G)


def auprc(spark, site_dir):
    return M.auprc(eval_rows(spark, site_dir), G)


def operating_point_of(rows: DataFrame) -> DataFrame:
    op = M.operating_point(rows.withColumn("_thr", EV.threshold_of()), G, "_thr")
    return op.withColumn("nne", F.when((F.col("task_name") == "sepsis") & (F.col("ppv") > 0), 1 / F.col("ppv")))


def operating_point(spark, site_dir):
    return operating_point_of(eval_rows(spark, site_dir))


def discrimination_of(rows: DataFrame, points: DataFrame | None = None) -> DataFrame:
    a = M.auroc(rows, G, points)
    p = M.auprc(rows, G, points).select(*G, "ap", "lift")
    j = a.join(p, G)
    sup = (F.col("n_pos") < M.SMALL_CELL) | ((F.col("n") - F.col("n_pos")) < M.SMALL_CELL)
    return j.select(*G, "n", *[F.when(sup, None).otherwise(F.col(c)).alias(c) for c in ["n_pos", "auroc", "ap", "lift"]],
                    sup.alias("suppressed"))


def discrimination_by_lead(spark, site_dir):
    return discrimination_of(eval_rows(spark, site_dir))


def reliability_bins(spark, site_dir):
    return M.reliability_bins(_non_sepsis(spark, site_dir), G)


def calibration_summary(spark, site_dir):
    return M.calibration_summary(_non_sepsis(spark, site_dir), G)


def calibration_slope(spark, site_dir):
    return M.calibration_slope(_non_sepsis(spark, site_dir), G)


def decision_curve(spark, site_dir):
    return M.decision_curve(_non_sepsis(spark, site_dir), G)


def suppress_of(bins: DataFrame) -> DataFrame:
    """Reliability cells under ten rows hidden; ece hidden when the whole group is under ten."""
    from pyspark.sql import Window
    small = F.col("n") < M.SMALL_CELL
    group_n = F.sum("n").over(Window.partitionBy(*G))
    return bins.select(*G, "bin", *[F.when(small, None).otherwise(F.col(c)).alias(c) for c in ["n", "observed", "expected"]],
                       F.when(group_n < M.SMALL_CELL, None).otherwise(F.col("ece")).alias("ece"),
                       small.alias("suppressed"))


def suppress_small_cells(spark, site_dir):
    return suppress_of(reliability_bins(spark, site_dir))


def age_band(c="age_at_admission", bands=AGE_BANDS):
    """Band label of an age: each band runs up to (not including) the next band's lower bound."""
    a = F.col(c)
    expr = F.when(a.isNull(), "unknown")
    for upper, label in bands:
        expr = expr.when(a < upper, label) if upper is not None else expr.otherwise(label)
    return expr


def fairness_cells(rows: DataFrame) -> DataFrame:
    """Per (task, lead, attribute, subgroup): rows, positives, AUROC and the operating point."""
    long = rows.withColumn("_thr", EV.threshold_of()).select(
        *G, "y_prob", "label", "_thr",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("subgroup"))
                            for a in EV.DEMO], F.struct(F.lit("age_band").alias("attribute"),
                                                        age_band().alias("subgroup")))).alias("_a")
    ).select(*G, "y_prob", "label", "_thr", "_a.attribute", "_a.subgroup")
    g = [*G, "attribute", "subgroup"]
    a = M.auroc(long, g)
    return a.join(M.operating_point(long, g, "_thr"), g)


def fairness_of(rows: DataFrame) -> DataFrame:
    """AUROC, sensitivity and PPV of each subgroup with at least ten rows."""
    return fairness_cells(rows).filter(F.col("n") >= M.SMALL_CELL).select(*G, "attribute", "subgroup", "n", "n_pos", "auroc", "sensitivity", "ppv")


def fairness_metrics(spark, site_dir):
    return fairness_of(eval_rows(spark, site_dir))


def fairness_gaps_of(fm: DataFrame) -> DataFrame:
    long = fm.select("task_name", "lead", "attribute",
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"))
                                         for m in ["auroc", "sensitivity", "ppv"]])).alias("_m")
                     ).select("task_name", "lead", "attribute", "_m.metric", "_m.v")
    agg = long.groupBy("task_name", "lead", "attribute", "metric").agg(
        F.count("v").alias("n_subgroups"), F.max("v").alias("_mx"), F.min("v").alias("_mn"))
    return agg.select("task_name", "lead", "attribute", "metric", "n_subgroups",
                      F.when(F.col("n_subgroups") >= 2, F.col("_mx") - F.col("_mn")).alias("gap"))


def fairness_gaps(spark, site_dir):
    return fairness_gaps_of(fairness_metrics(spark, site_dir))


def landmarks_with_outcome(rows: DataFrame) -> DataFrame:
    """Landmark rows with their stay's outcome (its highest label) and whether they alert."""
    from pyspark.sql import Window
    return (rows.filter(F.col("task_name").isin(EV.LANDMARK_TASKS))
            .withColumn("outcome", F.max("label").over(Window.partitionBy("task_name", "stay_id")))
            .withColumn("_alert", F.col("y_prob") >= EV.threshold_of()))


def lead_time_sensitivity_of(lm: DataFrame) -> DataFrame:
    agg = lm.filter(F.col("outcome") == 1).groupBy(*G).agg(F.count(F.lit(1)).alias("n_pos_stays"), F.count_if("_alert").alias("detected"))
    return agg.select(*G, "n_pos_stays", "detected",
                      F.try_divide(F.col("detected").cast("double"), F.col("n_pos_stays")).alias("sensitivity"))


def lead_time_sensitivity(spark, site_dir):
    return lead_time_sensitivity_of(landmarks_with_outcome(eval_rows(spark, site_dir)))


def median_lead_time_of(lm: DataFrame) -> DataFrame:
    """Per landmark task: positive stays, detected ones and the median lead of the first alert.

    Every landmark task with scored rows gets a row, with zero counts when it has
    no positive stay.
    """
    tasks = lm.select("task_name").distinct()
    stays = (lm.filter(F.col("outcome") == 1).groupBy("task_name", "stay_id")
             .agg(F.max(F.when(F.col("_alert"), F.col("lead"))).alias("_lt")))
    per = stays.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("n_pos_stays"), F.count("_lt").alias("n_detected"),
        F.median("_lt").cast("double").alias("median_lead"))
    return tasks.join(per, "task_name", "left").select(
        "task_name", F.coalesce("n_pos_stays", F.lit(0)).cast("long").alias("n_pos_stays"),
        F.coalesce("n_detected", F.lit(0)).cast("long").alias("n_detected"), "median_lead")


def median_lead_time(spark, site_dir):
    return median_lead_time_of(landmarks_with_outcome(eval_rows(spark, site_dir)))


def risk_trajectory_of(lm: DataFrame) -> DataFrame:
    return lm.groupBy(*G, F.col("outcome").cast("int").alias("outcome")).agg(
        F.countDistinct("stay_id").alias("n_stays"), F.avg("y_prob").alias("mean_risk"))


def risk_trajectory(spark, site_dir):
    return risk_trajectory_of(landmarks_with_outcome(eval_rows(spark, site_dir)))


def bootstrap_ci_of(rows: DataFrame, replicates: int = 200, seed: int = 0) -> DataFrame:
    a = M.auroc(rows, G).select(*G, "auroc")
    b = M.bootstrap_auroc(rows, G, "stay_id", replicates, seed)
    return a.join(b, G, "left").select(*G, "auroc", "lower", "upper",
                                       F.coalesce("n_replicates", F.lit(0)).cast("int").alias("n_replicates"))


def bootstrap_ci(spark, site_dir):
    return bootstrap_ci_of(eval_rows(spark, site_dir))


def recalibrate_scores(spark: SparkSession, site_dir: str) -> DataFrame:
    """Recalibrate shipped scores of later stays on the outcomes of earlier ones, per task and model version.

    The hourly screening task is left out. Labels of the recalibrated stays play no part.
    """
    site = Site(spark, site_dir)
    groups = ["task_name", "model_version"]
    rows = EV.scored_rows(site.tables.risk_scores).filter((F.col("task_name") != "sepsis") & ~F.isnan("y_prob"))
    rows = E.attach_encounter(rows, site.index).withColumnRenamed("hospitalization_join_id", "stay_id").select(
        "score_id", *groups, "stay_id", "prediction_dttm", "y_prob", "label")
    rows = checkpoint(RC.with_earlier_stays(rows, groups))
    return RC.isotonic_scores(rows.filter("fits"), rows.filter("not fits"), groups).select(
        "score_id", *groups, "stay_id", "y_prob", "label", "y_cal")


def task_definition_sha256(task: str) -> str:
    return hashlib.sha256(TASK_DEFINITIONS[task].encode()).hexdigest()


def report_metadata_of(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    meta = spark.createDataFrame(
        [(t, EV.REPORT_MODES[t], EV.THRESHOLDS[t], __version__, task_definition_sha256(t)) for t in EV.THRESHOLDS],
        "task_name string, report_mode string, threshold double, version string, task_definition_sha256 string")
    agg = rows.groupBy("task_name").agg(F.countDistinct("stay_id").alias("n_stays"),
                                        F.avg(F.when(F.col("lead") == 0, F.col("label"))).alias("prevalence"))
    return agg.join(meta, "task_name").select("task_name", "report_mode", F.lit("test").alias("split"), "n_stays",
                                              "prevalence", "threshold", "version", "task_definition_sha256")


def report_metadata(spark, site_dir):
    return report_metadata_of(eval_rows(spark, site_dir))


def report_files(rows: DataFrame, curve_steps: int = 100) -> dict:
    """The tables of each report file, by file and table, with every small count and what it decides hidden.

    Rows and their counts per distinct score are stored first, since most tables need them.
    Curves hold exact values at the thresholds k / ``curve_steps``. A table that keeps its
    leads has a row for each, hidden or not.
    """
    rows = checkpoint(rows)
    points = checkpoint(M.curve_points(rows, G))
    ns = rows.filter(F.col("task_name").isin(NON_SEPSIS))
    lm = landmarks_with_outcome(rows)
    n, pos = F.col("n"), F.col("n_pos")
    counts = points.groupBy(*G).agg((F.first("P") + F.first("N")).alias("_all"), F.first("P").alias("_pos"))

    def hidden(table, cells=(), keys=(), shown=()):
        """Hide by the lead's own counts and ``cells``."""
        joined = table.join(counts, G)
        out = M.hide_small(joined, [*G, *keys], [F.col("_pos"), F.col("_all") - F.col("_pos"), *cells], list(shown))
        return out.drop("_all", "_pos")

    at = M.threshold_counts(rows, G, curve_steps)
    cells = [F.col("tp"), F.col("fp"), F.col("P") - F.col("tp"), F.col("N") - F.col("fp")]
    curves = at.select(*G, "t", "tp", "fp", "P", "N", F.try_divide("tp", "P").alias("tpr"), F.try_divide("fp", "N").alias("fpr"),
                       F.try_divide("tp", F.col("tp") + F.col("fp")).alias("ppv"))
    benefit = M.net_benefit(at, G).join(at, [*G, "t"]).filter(F.col("task_name").isin(NON_SEPSIS))
    alerts = [F.col(c) for c in ("tp", "fp", "tn", "fn")]
    bins = M.reliability_bins(ns, G)
    groups = fairness_cells(rows)
    sensitivity = lead_time_sensitivity_of(lm)
    median = median_lead_time_of(lm)
    detected = [F.col("n_pos_stays"), F.col("detected"), F.col("n_pos_stays") - F.col("detected")]
    trajectory = risk_trajectory_of(lm)
    return {
        "discrimination": {
            "summary": hidden(M.auroc(rows, G, points).join(M.auprc(rows, G, points).drop("n", "n_pos"), G), shown=["n"]),
            "operating_point": hidden(operating_point_of(rows), alerts),
            "curves": hidden(curves, cells, ["t"]).drop("P", "N"),
            "interval": hidden(bootstrap_ci_of(rows)),
        },
        "calibration": {
            "summary": hidden(M.calibration_summary(ns, G), shown=["n"]),
            "slope": hidden(M.calibration_slope(ns, G), shown=["n"]),
            "bins": M.hide_small(bins.drop("ece"), [*G, "bin"], [n, n * F.col("observed"), n - n * F.col("observed")]),
            "error": hidden(bins.groupBy(*G).agg(F.first("ece").alias("ece"))),
        },
        "dca": {"curve": hidden(benefit, cells, ["t"]).drop("tp", "fp", "P", "N")},
        "fairness": {"subgroups": M.hide_small(groups, [*G, "attribute", "subgroup"], [n, pos, n - pos, *alerts], ["n"])},
        "leadtime": {
            "sensitivity": M.hide_small(sensitivity, G, detected),
            "median": M.hide_small(median, ["task_name"], [F.col("n_pos_stays"), F.col("n_detected"), F.col("n_pos_stays") - F.col("n_detected")]),
            "trajectory": M.hide_small(trajectory, [*G, "outcome"], [F.col("n_stays")]),
        },
    }


def report_metadata_hidden(rows: DataFrame) -> DataFrame:
    """Metadata without a prevalence that would reveal few positive or negative stays."""
    stays, share = F.col("n_stays"), F.col("prevalence")
    keys = [c for c in report_metadata_of(rows).columns if c not in ("n_stays", "prevalence")]
    return M.hide_small(report_metadata_of(rows), keys, [stays, stays * share, stays - stays * share], ["n_stays"])


def write_report(spark: SparkSession, root: str, rows: DataFrame, tasks: list) -> list:
    """Write each task's report files for evaluation rows below ``root``; returns (task, file, path, rows).

    A file holds metadata and named tables. Tables are aggregates of bounded size, collected
    once and split by task on the driver. Files without rows of a task aren't written.
    """
    rows = checkpoint(rows)
    about = {r["task_name"]: r.asDict() for r in report_metadata_hidden(rows).collect()}
    written = []
    for file, tables in report_files(rows).items():
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            found = dict(zip(tables, pool.map(lambda t: (t.columns, t.collect()), tables.values())))
        for task in tasks:
            own = {name: [r.asDict() for r in part if r["task_name"] == task] for name, (_, part) in found.items()}
            if any(own.values()):
                path = os.path.join(root, task, f"{file}.json")
                write_tables(spark, path, own, about.get(task))
                written.append((task, file, path, sum(map(len, own.values()))))
    return written


def write_tables(spark: SparkSession, path: str, tables: dict, about: dict | None = None) -> None:
    """Write named lists of rows as one JSON file; id columns are refused, hidden counts show as "<10"."""
    for rows in tables.values():
        for r in rows:
            if bad := ID_COLUMNS.intersection(map(str.lower, r)):
                raise ValueError(f"shared files may not carry id columns: {sorted(bad)}")
            if r.get("suppressed") and "n" in r and r["n"] is None:
                r["n"] = f"<{M.SMALL_CELL}"
    write_text(spark, path, json.dumps({"metadata": about, **tables}, default=str))


def report_task(spark: SparkSession, site_dir: str, task: str | None = None) -> DataFrame:
    """Write the report files of shipped scores to the shareable area; returns (task_name, section, path, n_rows) of each."""
    root = os.path.join(shareable_root(spark, site_dir), "reports")
    written = write_report(spark, root, eval_rows(spark, site_dir), [task] if task else list(EV.THRESHOLDS))
    return spark.createDataFrame(written, "task_name string, section string, path string, n_rows long")
