"""Modelling jobs: class weights, tuning sample, folds, search, fitting, scoring,
bundles, the prior fallback, per-task training and holdout inference."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as C
from ..operators import evaluation as EV
from ..operators import events as EVT
from ..operators import features as FT
from ..operators import metrics as M
from ..operators import model as MD
from ..operators.events import domains_from_settings
from ..session import checkpoint
from ..sources.bundle import bundle_exists, copy_bundle, load_bundle, save_bundle
from ..sources.site_tables import source_listing
from ..sources.store import read_manifest, store_once, write_once, write_text
from .cohort_jobs import build_cohorts, shareable_root, site_local_root
from .context import Site
from .event_jobs import event_store
from .feature_jobs import COUNT_TABLES, cached_counts, prediction_set_key, store_vocab, training_frame_of
from .report_jobs import write_report

EXTRAS = ["age_at_admission"]


def _stored_cohort(spark, site_dir, task) -> DataFrame:
    lc = C.LABEL_COLUMNS[task]
    return (build_cohorts(spark, site_dir).filter(F.col("task") == task).withColumnRenamed("label", lc))


def vocab_list(vocab: DataFrame) -> list:
    """Features in column order; their number is bounded by the distinct codes."""
    return [r["feature"] for r in vocab.orderBy("idx").collect()]


def _digest(value) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def task_frame(site: Site, task: str) -> DataFrame:
    """Training frame of a task: keys, split, label, width and sparse cells (age last), built once and stored."""
    spark, cohort, vocab = site.spark, _stored_cohort(site.spark, site.site_dir, task), store_vocab(site)
    key = {"predictions": prediction_set_key(cohort), "vocab": _digest(vocab_list(vocab)),
           "sources": source_listing(spark, site.site_dir, COUNT_TABLES)}
    path = os.path.join(site_local_root(spark, site.site_dir), "frames", task)

    def build():
        counts = cached_counts(site, task, cohort, event_store(site))
        return training_frame_of(cohort, C.LABEL_COLUMNS[task], FT.feature_vectors(cohort, counts, vocab))
    return store_once(spark, build, path, key)


def train_stats(train: DataFrame) -> dict:
    n, p, q, w = MD.pos_weight_of(train)
    return {"n_train": n, "n_pos": p, "n_neg": q, "pos_weight": w, "width": train.select("width").first()["width"] if n else 0}


def trainable(stats: dict) -> bool:
    """Whether there are train rows of both classes and columns to learn from."""
    return bool(stats["n_pos"] and stats["n_neg"] and stats["width"])


def fit(train: DataFrame, params: MD.TreeParams, stats: dict):
    """Fit weighted trees on all train rows."""
    return MD.gbt(params).fit(MD.with_weights(train, stats["pos_weight"]))


def _bundle_root(site: Site, task: str) -> str:
    return os.path.join(site_local_root(site.spark, site.site_dir), "models", task)


def trained_bundle(site: Site, task: str, params: MD.TreeParams | None = None, search: Search | None = None):
    """Fit (or reuse) the task's model bundle; returns (model or None, vocab, stats, folder).

    With a ``search``, the parameters with the best cross-validated AUROC on train rows are
    used for the final fit, which always takes all train rows. The bundle key is the cohort's
    prediction fingerprint, the raw tables and the parameters; an equal key reuses the saved
    model. Nothing is saved in the fallback case.
    """
    spark = site.spark
    params = params or MD.TreeParams()
    vocab = vocab_list(store_vocab(site))
    cohort = _stored_cohort(spark, site.site_dir, task)
    key = {"predictions": prediction_set_key(cohort), "params": params.to_dict(), "vocab": vocab,
           "sources": source_listing(spark, site.site_dir, COUNT_TABLES), "search": search and search.to_dict()}
    folder, model, stats = stored_bundle(spark, _bundle_root(site, task), key, task_frame(site, task), vocab, params, search,
                                         lambda: FT.code_map(EVT.restrict_events(event_store(site), cohort)))
    return model, vocab, stats, folder


def stored_bundle(spark: SparkSession, root: str, key: dict, frame: DataFrame, vocab: list, params: MD.TreeParams,
                  search: Search | None, codes: Callable[[], DataFrame]):
    """The bundle in ``root`` if it has this key, else one fitted on the frame's train rows; (folder, model, stats).

    Without rows of both classes or without columns, the folder and the model are None.
    """
    m = read_manifest(spark, root)
    if m and m.get("key") == key:
        folder = None if m["fallback"] else os.path.join(root, m["data"])
        return folder, load_bundle(spark, folder)[0] if folder else None, m["stats"]
    train = frame.filter(F.col("split") == "train")
    stats = train_stats(train)
    model, run = None, f"bundle-{_digest(key)[:12]}-{os.urandom(4).hex()}"
    if trainable(stats):
        if search:
            best = tune(train, search).filter("best").first()
            params, stats = search.chosen(best, params), {**stats, "n_trials": search.n_trials, "cv_auroc": best["cv_auroc"]}
        model = fit(train, params, stats)
        stats["n_trees"] = model.getNumTrees
        save_bundle(spark, os.path.join(root, run), model, vocab, EXTRAS,
                    {**params.to_dict(), "stats": stats, "code_map": [[r["code"], r["feature"]] for r in codes().collect()]})
    stats = {**stats, "params": params.to_dict()}
    write_text(spark, os.path.join(root, "_MANIFEST.json"),
               json.dumps({"key": key, "data": run, "stats": stats, "fallback": model is None}, sort_keys=True))
    return os.path.join(root, run) if model else None, model, stats


def score_frame(model, frame: DataFrame, prior: float | None = None) -> DataFrame:
    """y_prob for every row: the model's probability, or the constant prior in the fallback case."""
    if model is None:
        return frame.withColumn("y_prob", F.lit(float(prior or 0.0)))
    return MD.score(model, MD.with_features(frame)).drop("features")


def _prior(frame: DataFrame, model=None) -> float | None:
    """Train prevalence, which is only needed without a model."""
    if model is not None:
        return None
    r = frame.filter(F.col("split") == "train").agg(F.avg(F.coalesce("label", F.lit(0)))).first()[0]
    return float(r) if r is not None else 0.0


def train_model(spark: SparkSession, site_dir: str):
    """Fit the mortality model on the whole train split; one summary row with its train AUROC."""
    site = Site(spark, site_dir)
    params = MD.TreeParams()
    model, vocab, stats, _ = trained_bundle(site, "mortality", params)
    frame = task_frame(site, "mortality")
    train = score_frame(model, frame.filter(F.col("split") == "train"), _prior(frame, model))
    auc = M.auroc(train.withColumn("_g", F.lit(1)), ["_g"]).first()["auroc"]
    return spark.createDataFrame(
        [(stats["n_train"], len(vocab) + len(EXTRAS), float(stats["pos_weight"]),
          params.n_estimators, params.max_depth, auc)],
        "n_train long, n_features int, pos_weight double, n_trees int, max_depth int, train_auroc double")


def score_model(spark, site_dir):
    """Scores of every mortality prediction (both splits) from the trained model."""
    site = Site(spark, site_dir)
    model, _, _, _ = trained_bundle(site, "mortality")
    frame = task_frame(site, "mortality")
    return score_frame(model, frame, _prior(frame, model)).select("prediction_id", "split", "y_prob")


def model_bundle(spark, site_dir):
    """The mortality bundle read back in a new session: its input columns in order, none without a model."""
    site = Site(spark, site_dir)
    _, _, _, folder = trained_bundle(site, "mortality")
    vocab, extras = load_bundle(spark.newSession(), folder)[1:3] if folder else ([], [])
    rows = [(i, name, "vocab") for i, name in enumerate(vocab)] + \
        [(len(vocab) + j, name, "extra") for j, name in enumerate(extras)]
    return spark.createDataFrame(rows, "idx int, name string, kind string")


def prior_fallback(spark, site_dir):
    """Constant score at the extubation cohort's train prevalence (as when no model can be fitted)."""
    site = Site(spark, site_dir)
    c = site.extubation
    p = _prior(c.withColumnRenamed("label_extubation_failure_24h", "label"))
    return c.select("prediction_id", "split", F.col("label_extubation_failure_24h").alias("label"),
                    F.lit(p).alias("y_prob"), F.lit(1 if p >= 0.5 else 0).alias("y_pred"))


def tuning_sample(spark, site_dir, cap: int = 2_000_000, seed: int = 0):
    c = Site(spark, site_dir).sepsis.filter(F.col("split") == "train")
    rows = c.select("prediction_id", F.coalesce("label_sepsis_6h", F.lit(0)).cast("int").alias("label"))
    return MD.tuning_sample(rows, cap, seed)


def stratified_folds(spark, site_dir, seed: int = 0):
    c = Site(spark, site_dir).mortality.filter(F.col("split") == "train")
    rows = c.select("prediction_id", F.coalesce("label_mortality", F.lit(0)).cast("int").alias("label"))
    return MD.stratified_folds(rows, seed).select("prediction_id", "label", "fold", "k")


@dataclass
class Search:
    """A random search over tree parameters; rates and penalties are drawn on a log scale."""
    n_trials: int = 30
    seed: int = 0
    trees: tuple = (100, 600)
    depth: tuple = (3, 10)
    learning_rate: tuple = (0.001, 0.3)
    subsample: tuple = (0.5, 1.0)
    colsample: tuple = (0.5, 1.0)
    min_child_weight: tuple = (1.0, 10.0)
    #: At most so many train rows take part in the search; the final fit takes all.
    cap: int = 2_000_000
    #: Trials that run at once, each as Spark jobs of its own.
    parallelism: int = 8

    def to_dict(self) -> dict:
        return {k: list(v) if isinstance(v, tuple) else v for k, v in asdict(self).items() if k != "parallelism"}

    def draws(self) -> list[MD.TreeParams]:
        rng = random.Random(self.seed)
        return [MD.TreeParams(n_estimators=rng.randint(*self.trees), max_depth=rng.randint(*self.depth),
                              learning_rate=math.exp(rng.uniform(*map(math.log, self.learning_rate))),
                              subsample=rng.uniform(*self.subsample), colsample=rng.uniform(*self.colsample),
                              min_child_weight=rng.uniform(*self.min_child_weight), seed=self.seed) for _ in range(self.n_trials)]

    def chosen(self, trial, params: MD.TreeParams) -> MD.TreeParams:
        """The parameters of a trial as ``tune`` returns it; what it doesn't search is taken from ``params``."""
        return replace(params, seed=self.seed, **{k: trial[k] for k in (
            "n_estimators", "max_depth", "learning_rate", "subsample", "colsample", "min_child_weight")})


def cv_auroc(data: DataFrame, params: MD.TreeParams, k: int) -> float:
    """Mean AUROC on the held-out fold over k folds, each fit with all trees asked for on the others."""
    aucs = []
    for f in range(k):
        model = MD.gbt(params).fit(data.filter(F.col("fold") != f))
        held = MD.score(model, data.filter(F.col("fold") == f)).withColumn("_g", F.lit(1))
        a = M.auroc(held, ["_g"]).first()["auroc"]
        if a is not None:
            aucs.append(a)
    return sum(aucs) / len(aucs) if aucs else float("nan")


def tune(train: DataFrame, search: Search) -> DataFrame:
    """Random search over the tree parameters by cross-validated AUROC on train rows only.

    Trials run concurrently as independent Spark jobs.
    """
    spark = train.sparkSession
    sample = MD.tuning_sample(train, search.cap, search.seed)
    folds = MD.stratified_folds(sample, search.seed)
    n, p, q, w = MD.pos_weight_of(sample)
    k = folds.select("k").first()["k"] if n else 2
    data = MD.with_weights(MD.with_features(folds), w).cache()
    trials = search.draws()
    with ThreadPoolExecutor(max_workers=search.parallelism) as pool:
        scores = list(pool.map(lambda t: cv_auroc(data, t, k), trials))
    data.unpersist()
    best = max(range(len(scores)), key=lambda i: (scores[i] == scores[i], scores[i], -i))
    rows = [(i, t.n_estimators, t.max_depth, t.learning_rate, t.subsample, t.colsample, t.min_child_weight,
             None, None, s if s == s else None, i == best) for i, (t, s) in enumerate(zip(trials, scores))]
    return spark.createDataFrame(rows, "trial int, n_estimators int, max_depth int, learning_rate double, "
                                       "subsample double, colsample double, min_child_weight double, "
                                       "reg_lambda double, reg_alpha double, cv_auroc double, best boolean")


def tune_model(spark, site_dir, search: Search | None = None):
    """One row per trial of a search for the mortality task."""
    return tune(task_frame(Site(spark, site_dir), "mortality").filter(F.col("split") == "train"), search or Search())


def _scored_rows_for_report(preds: DataFrame, cohort: DataFrame, task: str) -> DataFrame:
    """Test predictions shaped like shipped scores, for the task report."""
    c = cohort.select("prediction_id", "prediction_dttm", "window_number", "age_at_admission", *C.DEMOGRAPHICS)
    return (preds.filter(F.col("split") == "test").join(c, "prediction_id")
            .select(F.lit(task).alias("task_name"), F.col("hospitalization_join_id").alias("stay_id"),
                    F.col("window_number").cast("long").alias("score_id"), "prediction_dttm", "y_prob",
                    F.coalesce("label", F.lit(0)).alias("label"),
                    *[F.coalesce(F.col(d), F.lit("unknown")).alias(d) for d in C.DEMOGRAPHICS], "age_at_admission"))


def _report_on(site: Site, preds: dict, folder: str) -> None:
    """One pass over the test predictions of all tasks writes every task's shareable report."""
    if preds:
        rows = reduce(DataFrame.unionByName, (_scored_rows_for_report(p, _stored_cohort(site.spark, site.site_dir, t), t) for t, p in preds.items()))
        write_report(site.spark, os.path.join(shareable_root(site.spark, site.site_dir), folder), EV.evaluation_rows(rows), list(preds))


def _predictions(scored: DataFrame, cohort: DataFrame, task: str) -> DataFrame:
    """Scored rows with the cohort's own label, as predictions are stored."""
    labels = cohort.select("prediction_id", F.col(C.LABEL_COLUMNS[task]).cast("int").alias("_label"))
    return scored.join(labels, "prediction_id").select(
        F.lit(task).alias("task"), "prediction_id", "hospitalization_id", "hospitalization_join_id", "split",
        F.col("_label").alias("label"), "y_prob", (F.col("y_prob") >= 0.5).cast("int").alias("y_pred"))


def _train_task(site: Site, task: str, params: MD.TreeParams | None, search: Search | None) -> DataFrame:
    model, _, _, _ = trained_bundle(site, task, params, search)
    frame, cohort = task_frame(site, task), _stored_cohort(site.spark, site.site_dir, task)
    key = {"bundle": read_manifest(site.spark, _bundle_root(site, task))["data"]}
    return write_once(_predictions(score_frame(model, frame, _prior(frame, model)), cohort, task),
                      os.path.join(site_local_root(site.spark, site.site_dir), "predictions", task), key)


def train_and_score(spark: SparkSession, site_dir: str, params: MD.TreeParams | None = None,
                    search: Search | None = None, parallelism: int = 5) -> DataFrame:
    """Per task: fit on train rows (or the prior fallback), score every row, save bundle,
    predictions and the test-split report. Tasks train concurrently; with a ``search``,
    each with the best parameters found on its own train rows."""
    site = Site(spark, site_dir)
    build_cohorts(spark, site_dir)
    store_vocab(site)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(lambda t: _train_task(site, t, params, search), C.TASKS))
    _report_on(site, dict(zip(C.TASKS, parts)), "reports_trained")
    return reduce(DataFrame.unionByName, parts)


def tune_and_train(spark: SparkSession, site_dir: str, search: Search | None = None) -> DataFrame:
    """Search parameters per task, fit the final models with the best ones, save and report as ``train_and_score``.

    Returns one row per task: its train rows and weights, the best trial's parameters and
    cross-validated AUROC, the trees of the saved model and its AUROC on test rows. Tasks
    that can't be trained have no trials and no model.
    """
    preds = train_and_score(spark, site_dir, search=search or Search())
    test = {r["task"]: r["auroc"] for r in M.auroc(preds.filter("split = 'test'").fillna(0, ["label"]), ["task"]).collect()}
    site, rows = Site(spark, site_dir), []
    for task in C.TASKS:
        m = read_manifest(spark, _bundle_root(site, task))
        stats, fell = m["stats"], m["fallback"]
        found = [stats["cv_auroc"], *(stats["params"][k] for k in ("n_estimators", "max_depth", "learning_rate")), stats["n_trees"], test.get(task)] if not fell else [None] * 6
        rows.append((task, stats["n_train"], len(m["key"]["vocab"]) + len(EXTRAS), float(stats["pos_weight"]), stats.get("n_trials", 0), *found))
    return spark.createDataFrame(rows, "task string, n_train long, n_features int, pos_weight double, n_trials int, cv_auroc double, "
                                       "n_estimators int, max_depth int, learning_rate double, n_trees int, test_auroc double")


def ship_bundles(spark: SparkSession, site_dir: str, folder: str, params: MD.TreeParams | None = None) -> str:
    """Train every task at a site and copy its bundles to ``folder``, which is all that another site needs."""
    train_and_score(spark, site_dir, params)
    site = Site(spark, site_dir)

    def ship(task: str) -> None:
        m = read_manifest(spark, _bundle_root(site, task))
        if not m["fallback"] and not bundle_exists(spark, os.path.join(folder, task)):
            copy_bundle(spark, os.path.join(_bundle_root(site, task), m["data"]), os.path.join(folder, task))

    with ThreadPoolExecutor(max_workers=len(C.TASKS)) as pool:
        list(pool.map(ship, C.TASKS))
    return folder


def score_with_bundles(spark: SparkSession, site_dir: str, folder: str, bundle_codes: bool = False) -> DataFrame:
    """Score each task's test rows with the bundles in ``folder``, store the predictions and report on them.

    Only the bundles and this site's tables are read, and nothing is trained. Tasks whose
    model or vocabulary is missing are skipped. Whether a code is numeric, which names its
    feature, is judged on this site's test encounters; with ``bundle_codes``, codes that the
    bundle's own site has seen keep the features they had there. Features that the bundle
    doesn't know are dropped, missing ones stay empty. Returns the stored predictions and
    n_known, the counted events of features that the bundle knows.
    """
    site = Site(spark, site_dir)
    test = build_cohorts(spark, site_dir).filter(F.col("split") == "test")
    events = event_store(site, test.select("hospitalization_join_id").distinct(), scope="holdout")

    def score_task(task: str) -> DataFrame | None:
        bundle = os.path.join(folder, task)
        if not bundle_exists(spark, bundle):
            return None
        model, vocab, extras, params = load_bundle(spark, bundle)
        if extras != EXTRAS:
            raise ValueError(f"the bundle of {task} wants the columns {extras}; this version adds {EXTRAS}")
        cohort = test.filter(F.col("task") == task).withColumnRenamed("label", C.LABEL_COLUMNS[task])
        cmap, codes = None, "site"
        if bundle_codes:
            shipped, codes = spark.createDataFrame(params["code_map"], "code string, feature string"), _digest(params["code_map"])
            unseen = FT.code_map(EVT.restrict_events(events, cohort)).select("code", "feature").join(shipped, "code", "left_anti")
            cmap = shipped.unionByName(unseen)
        counts = cached_counts(site, task, cohort, events, "holdout", cmap, os.path.join("holdout", "counts"), codes=codes)
        columns = spark.createDataFrame(list(zip(vocab, range(len(vocab)))), "feature string, idx int")
        frame = training_frame_of(cohort, C.LABEL_COLUMNS[task], FT.feature_vectors(cohort, counts, columns))
        known = counts.join(F.broadcast(columns), "feature", "left_semi").groupBy("prediction_id").agg(F.sum("n").alias("_n"))
        out = (_predictions(MD.score(model, MD.with_features(frame)), cohort, task).join(known, "prediction_id", "left")
               .withColumn("n_known", F.coalesce("_n", F.lit(0)).cast("long")).drop("_n"))
        key = {"bundle": _digest([vocab, params, model.uid]), "codes": codes, "predictions": prediction_set_key(cohort),
               "sources": source_listing(spark, site_dir, COUNT_TABLES)}
        return write_once(out, os.path.join(site_local_root(spark, site_dir), "holdout", "predictions", task), key)

    # tasks are scored side by side: most of their jobs are too small for all cores
    with ThreadPoolExecutor(max_workers=len(C.TASKS)) as pool:
        found = {task: out for task, out in zip(C.TASKS, pool.map(score_task, C.TASKS)) if out is not None}
    _report_on(site, found, "reports_holdout")
    empty = spark.createDataFrame([], "task string, prediction_id string, hospitalization_id string, hospitalization_join_id string, "
                                      "split string, label int, y_prob double, y_pred int, n_known long")
    return reduce(DataFrame.unionByName, found.values(), empty)


def infer_holdout(spark: SparkSession, site_dir: str, folder: str | None = None, params: MD.TreeParams | None = None) -> DataFrame:
    """Score each task's test split with the bundles in ``folder`` and report on it.

    Without a folder, models trained on these tables stand in for shipped ones.
    """
    if folder is None:
        trained = _digest([source_listing(spark, site_dir, COUNT_TABLES), (params or MD.TreeParams()).to_dict()])[:12]
        folder = ship_bundles(spark, site_dir, os.path.join(site_local_root(spark, site_dir), "shipped", trained), params)
    return score_with_bundles(spark, site_dir, folder, bundle_codes=True).drop("n_known")


def external_validation(spark: SparkSession, site_dir: str, folder: str) -> DataFrame:
    """Validate models trained elsewhere on this site's test rows, from the bundles in ``folder`` alone.

    Counts are those of a holdout-only preparation of this site. Returns task, prediction_id,
    hospitalization_join_id, label, n_known and y_prob.
    """
    return score_with_bundles(spark, site_dir, folder).select("task", "prediction_id", "hospitalization_join_id", "label", "n_known", "y_prob")


#: Domains of a model that needs no medication or ventilator data, and of the assessments only two scores.
CORE_DOMAINS = {"vitals": {}, "labs": {}, "assessments": {"categories": ["GCS Total", "RASS"]}}


def retrain_task(spark: SparkSession, site_dir: str, task: str = "mortality", train_end: str = "2024-04-30",
                 test_start: str = "2024-06-01", domains: dict | None = None, vocab: DataFrame | None = None,
                 params: MD.TreeParams | None = None) -> DataFrame:
    """Retrain one task with date cut-offs, event domains and a vocabulary of its own; other tasks stay as they are.

    Encounters whose first prediction lies between the dates drop out. Only the chosen domains'
    events (by default ``CORE_DOMAINS``) of the others are extracted. Model columns are the
    vocabulary (feature, idx; by default the whole site's) and age, so they don't depend on the
    domains. The bundle, the events and the counts are stored apart from those of usual
    training. Returns per prediction its keys, split, label, n_events (all extracted events
    before it), the number of columns and the score, which is the train prevalence if no
    model can be fitted.
    """
    site = Site(spark, site_dir, split_dates=(train_end, test_start))
    settings = CORE_DOMAINS if domains is None else domains
    cohort = site.cohort(task)
    columns = store_vocab(Site(spark, site_dir)) if vocab is None else vocab
    names, params = vocab_list(columns), params or MD.TreeParams()
    area = os.path.join(site.area, f"domains-{_digest(settings)[:12]}")
    events = event_store(site, cohort, os.path.join(area, task), domains_from_settings(settings))
    counts = cached_counts(site, task, cohort, events, "all", area=os.path.join(area, "counts"))
    frame = checkpoint(training_frame_of(cohort, C.LABEL_COLUMNS[task], FT.feature_vectors(cohort, counts, columns)))
    key = {"predictions": prediction_set_key(cohort), "params": params.to_dict(), "vocab": names, "domains": settings,
           "sources": source_listing(spark, site_dir, COUNT_TABLES)}
    root = os.path.join(site_local_root(spark, site_dir), area, "models", task)
    _, model, _ = stored_bundle(spark, root, key, frame, names, params, None, lambda: FT.code_map(events))
    earlier = counts.groupBy("prediction_id").agg(F.sum("n").alias("_n"))
    return score_frame(model, frame, _prior(frame, model)).join(earlier, "prediction_id", "left").select(
        "prediction_id", "hospitalization_join_id", "split", "label", F.coalesce("_n", F.lit(0)).cast("long").alias("n_events"), "width", "y_prob")
