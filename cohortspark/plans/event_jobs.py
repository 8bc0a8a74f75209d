"""Event jobs: per-domain emitters, the shared event store, its registry and code map."""

from __future__ import annotations

import hashlib
import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import md5_prefix_decimal
from ..functions.text import trim_lower
from ..functions.timecols import US_PER_HOUR, instant_micros
from ..operators import cohorts as C
from ..operators import encounters as E
from ..operators import events as EV
from ..operators import features as FT
from ..operators.row_fates import row_fates, stay_horizons
from ..sources.schemas import EVENT_COLUMNS
from ..sources.site_tables import source_files, source_listing
from ..sources.store import store_once, write_shareable
from .cohort_jobs import shareable_root, site_local_root
from .context import Site

EVENT_TABLES = ["clif_patient", "clif_hospitalization", "clif_vitals", "clif_labs", "clif_respiratory_support",
                "clif_patient_assessments", "clif_medication_admin_continuous",
                "clif_medication_admin_intermittent"]

#: So many bytes of raw tables, at most, are sorted into one file of the event store; in memory they are many times as large.
BYTES_PER_FILE = 8_000_000


def _domain_events(spark, site_dir, name):
    site = Site(spark, site_dir)
    d = EV.domain_by_name(name)
    return EV.emit_domain(site.tables[d.table], d, site.index, site.zone)


def events_vitals(spark, site_dir):
    return _domain_events(spark, site_dir, "vitals")


def events_labs(spark, site_dir):
    return _domain_events(spark, site_dir, "labs")


def events_respiratory(spark, site_dir):
    return _domain_events(spark, site_dir, "respiratory")


def events_assessments(spark, site_dir):
    return _domain_events(spark, site_dir, "assessments")


def events_meds_continuous(spark, site_dir):
    return _domain_events(spark, site_dir, "meds_continuous")


def events_meds_intermittent(spark, site_dir):
    return _domain_events(spark, site_dir, "meds_intermittent")


def events_diagnoses(spark, site_dir):
    """Discharge diagnoses as events; kept out of the store because they leak the outcome."""
    site = Site(spark, site_dir)
    return EV.diagnosis_events(site.tables.diagnosis, site.tables.hospitalization, site.index, site.zone)


def convert_dose_units(spark, site_dir):
    site = Site(spark, site_dir)
    return EV.convert_dose_units(site.tables.meds_continuous, site.tables.dose_unit_rules)


def trace_raw_rows(spark: SparkSession, site_dir: str) -> DataFrame:
    """How many rows of each clinical table reach each task's features, and where the others are lost.

    For every task and table, the counts add up to the table's rows.
    """
    site = Site(spark, site_dir)
    horizons = stay_horizons(site.tables.hospitalization, site.index, site.cohorts)
    return reduce(DataFrame.unionByName, [row_fates(site.tables[d.table], d, horizons, list(C.TASKS), site.zone)
                                          for d in EV.default_domains()])


def encounter_set_key(encounters: DataFrame) -> list:
    """Order-free identity of an encounter set: its size and the sum of md5 prefixes."""
    row = (encounters.select("hospitalization_join_id").distinct()
           .agg(F.count(F.lit(1)).alias("n"), F.sum(md5_prefix_decimal("hospitalization_join_id")).alias("h"))
           .first())
    return [int(row["n"]), str(row["h"] or 0)]


def store_path(spark, site_dir, scope: str = "all") -> str:
    return os.path.join(site_local_root(spark, site_dir), "event_store", scope)


def event_store(site: Site, scope_encounters: DataFrame | None = None, scope: str = "all",
                domains: list | None = None, events: DataFrame | None = None) -> DataFrame:
    """Write (or reuse) the event store of a scope; returns the stored events.

    The store is Parquet laid out by encounter and month, so one encounter's events
    sit together while a very long encounter still spans several files.
    Its manifest key (scope, encounter count and hash, domain settings, input
    listing) is written only after all data; an equal key skips the build. The
    code registry is written beside it. ``events`` are the rows to store if they are
    known already, as after a refresh.
    """
    spark = site.spark
    domains = domains or EV.default_domains()
    index = site.index
    if scope_encounters is not None:
        members = E.expand_members(scope_encounters.select(F.col("hospitalization_join_id").alias("hospitalization_id")),
                                   index)
        index = index.join(members, "hospitalization_id", "left_semi")
        enc_key = encounter_set_key(scope_encounters)
    else:
        enc_key = encounter_set_key(index)
    settings = hashlib.sha256(json.dumps(EV.domain_settings(domains) + [site.zone, site.gap_hours],
                                         sort_keys=True).encode()).hexdigest()
    key = {"scope": scope, "encounters": enc_key, "domains_sha256": settings,
           "sources": source_listing(spark, site.site_dir, EVENT_TABLES)}
    n_files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(size for _, size, _ in key["sources"]) // BYTES_PER_FILE)
    path = store_path(spark, site.site_dir, scope)
    stored = store_once(spark, lambda: EV.assemble_events(site.tables, index, site.zone, domains) if events is None else events,
                        os.path.join(path, "events"), key, extra={"files": source_files(spark, site.site_dir, EVENT_TABLES)},
                        partition_hint=(n_files, ["hospitalization_join_id", F.trunc("time", "month")], ["hospitalization_join_id", "time"]))
    store_once(spark, lambda: EV.code_registry(stored), os.path.join(path, "codes"), key)
    return stored.select(*EVENT_COLUMNS)


def build_event_store(spark: SparkSession, site_dir: str) -> DataFrame:
    """Standardised events of every stay, written once and reused while inputs are unchanged."""
    return event_store(Site(spark, site_dir))


def restrict_events(spark, site_dir):
    site = Site(spark, site_dir)
    return EV.restrict_events(event_store(site), site.mortality)


def code_registry(spark, site_dir):
    """Registry of every raw code, written to the shareable area (counts under ten shown as ten)."""
    site = Site(spark, site_dir)
    reg = EV.code_registry(event_store(site))
    write_shareable(reg, os.path.join(shareable_root(spark, site_dir), "code_registry"),
                    {"sources": source_listing(spark, site_dir, EVENT_TABLES)})
    return reg


def code_registry_descriptions(spark, site_dir):
    """The registry with descriptions from the site's own lookup table, written to the shareable area."""
    site = Site(spark, site_dir)
    reg = EV.code_registry(event_store(site), descriptions=site.tables["code_descriptions"])
    return write_shareable(reg, os.path.join(shareable_root(spark, site_dir), "code_registry_described"),
                           {"sources": source_listing(spark, site_dir, [*EVENT_TABLES, "code_descriptions"])})


#: The time column by which each event table's rows should lie inside their stay.
TIME_COLUMNS = {"clif_adt": "in_dttm", "clif_labs": "lab_result_dttm", "clif_medication_admin_continuous": "admin_dttm",
                "clif_medication_admin_intermittent": "admin_dttm", "clif_vitals": "recorded_dttm",
                "clif_respiratory_support": "recorded_dttm", "clif_patient_assessments": "recorded_dttm"}


def check_time_zone(spark: SparkSession, site_dir: str, hours: int = 12) -> DataFrame:
    """How many rows of each event table lie inside their stay if all times moved by -``hours`` to ``hours``.

    A table whose best shift isn't 0 probably holds times in another zone, which would let
    features see the future. Only rows with a time and a closed stay count. Of equally good
    shifts the one nearest 0 is best, then the negative one. One pass over each table.
    """
    tables, shifts = Site(spark, site_dir).tables, range(-hours, hours + 1)
    stays = tables.hospitalization.filter("discharge_dttm is not null").select(
        "hospitalization_id", instant_micros("admission_dttm").alias("_from"), instant_micros("discharge_dttm").alias("_to"))
    parts = []
    for name, column in TIME_COLUMNS.items():
        rows = tables[name].filter(F.col(column).isNotNull()).select("hospitalization_id", instant_micros(column).alias("_t")).join(stays, "hospitalization_id")
        inside = [F.count_if((F.col("_t") + k * US_PER_HOUR).between(F.col("_from"), F.col("_to"))) for k in shifts]
        cells = F.array(*[F.struct(F.lit(k).alias("shift_hours"), n.alias("n_inside")) for k, n in zip(shifts, inside)])
        parts.append(rows.agg(F.count(F.lit(1)).alias("n_rows"), cells.alias("cells")).select(F.lit(name).alias("source_table"), "n_rows", "cells"))
    best = F.array_max(F.transform("cells", lambda c: F.struct(c["n_inside"], -F.abs(c["shift_hours"]), -c["shift_hours"])))
    found = reduce(DataFrame.unionByName, parts).select("source_table", "n_rows", (-best["col3"]).alias("_best"), F.inline("cells"))
    return found.select("source_table", "shift_hours", "n_rows", "n_inside", (F.col("shift_hours") == F.col("_best")).alias("best"))


def code_map(spark, site_dir):
    return FT.code_map(event_store(Site(spark, site_dir)))


def build_vocab(spark, site_dir):
    """Feature vocabulary of the whole store, also written as an ordered list file."""
    site = Site(spark, site_dir)
    from .feature_jobs import store_vocab
    vocab = store_vocab(site)
    path = os.path.join(site_local_root(spark, site_dir), "vocab")
    from ..sources.bundle import write_vocab_file
    write_vocab_file(spark, os.path.join(path, "vocab.json"), vocab)
    return vocab


def approx_code_encounters(spark, site_dir, rsd: float = 0.01):
    """Exact events and approximate distinct encounters per code (HyperLogLog++, relative sd ``rsd``)."""
    ev = event_store(Site(spark, site_dir))
    return (ev.filter(F.col("code").isNotNull()).groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.approx_count_distinct("hospitalization_join_id", rsd).alias("n_encounters_approx")))


def encounter_summary(spark, site_dir):
    """Per encounter: patient, stays, site-time bounds, ICU hours, event volume and death."""
    site = Site(spark, site_dir)
    hosp = site.tables.hospitalization.join(site.index.select("hospitalization_id", "hospitalization_join_id"),
                                            "hospitalization_id")
    from ..functions.timecols import to_site_time
    base = hosp.groupBy("hospitalization_join_id").agg(
        F.first("patient_id").alias("patient_id"), F.count(F.lit(1)).alias("n_stays"),
        F.min("admission_dttm").alias("_adm"), F.max("discharge_dttm").alias("_dis"),
        F.count_if(F.col("discharge_dttm").isNull()).alias("_open"),
        F.bool_or(trim_lower("discharge_category") == "expired").alias("_died"))
    icu = site.icu_instants.groupBy("hospitalization_join_id").agg(
        (F.sum(instant_micros("last_out") - instant_micros("first_in")) / F.lit(3_600_000_000.0)).alias("icu_hours"))
    n_ev = event_store(site).groupBy("hospitalization_join_id").agg(F.count(F.lit(1)).alias("n_events"))
    return (base.join(icu, "hospitalization_join_id", "left").join(n_ev, "hospitalization_join_id", "left")
            .select("hospitalization_join_id", "patient_id", "n_stays",
                    to_site_time("_adm", site.zone).alias("first_admission"),
                    F.when(F.col("_open") == 0, to_site_time("_dis", site.zone)).alias("last_discharge"),
                    F.coalesce("icu_hours", F.lit(0.0)).alias("icu_hours"),
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("_died", F.lit(False)).alias("died")))
