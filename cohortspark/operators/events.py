"""Standardising raw clinical tables into one long event table.

Each domain is a small specification: the time column, the category column
(rows with a blank category are not emitted) and how code, numeric_value and
text_value are formed. One emitter applies every specification: rows need a
known stay and a time, times move to the site wall clock, and each event carries
subject_id (the stay's patient) and the encounter key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import level_or_unk, norm, norm_text, trim_lower
from ..functions.timecols import to_site_time
from ..session import broadcast_if_small
from ..sources.schemas import EVENT_COLUMNS

RESP_SETTINGS = ["fio2_set", "lpm_set", "peep_set", "tidal_volume_set", "resp_rate_set", "pressure_support_set"]
WHITE_SPACE = " \t\n\x0b\f\r"
# Assessments extracted by default: the four coma-scale scores and the sedation scale.
DEFAULT_ASSESSMENTS = ["gcs_total", "gcs_eye", "gcs_verbal", "gcs_motor", "rass"]


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _null_string() -> Column:
    return F.lit(None).cast("string")


def _code(prefix: str, *levels: Column) -> Column:
    return F.concat_ws("//", F.lit(prefix), *[level_or_unk(lv) for lv in levels])


@dataclass
class Domain:
    """How one raw table becomes events."""
    name: str
    table: str
    time_col: str
    category_col: str | None
    emit: Callable[[DataFrame], DataFrame]  # -> hospitalization_id, _t, code, numeric_value, text_value
    categories: list | None = field(default=None)  # None: every category


def _vitals(df):
    return df.select("hospitalization_id", "_t", _code("VITAL", norm("vital_category")).alias("code"),
                     F.col("vital_value").alias("numeric_value"), _null_string().alias("text_value"))


def _labs(df):
    text = F.trim("lab_value")
    return df.select("hospitalization_id", "_t",
                     _code("LAB", norm("lab_category"), trim_lower("reference_unit"), norm("lab_order_category"))
                     .alias("code"),
                     F.col("lab_value_numeric").alias("numeric_value"),
                     F.when(F.col("lab_value_numeric").isNull() & (text != ""), text).alias("text_value"))


def _respiratory_entries() -> Column:
    """Device, mode and each non-null setting of a row, as (code, v)."""
    entries = [
        F.when(F.trim("device_category") != "",
               F.struct(_code("RESP", F.lit("device_category"), norm("device_category")).alias("code"),
                        _null_double().alias("v"))),
        F.when(F.trim("mode_category") != "",
               F.struct(_code("RESP", F.lit("mode_category"), norm("mode_category")).alias("code"),
                        _null_double().alias("v"))),
        *[F.when(F.col(c).isNotNull(), F.struct(F.lit(f"RESP//{c}").alias("code"), F.col(c).alias("v")))
          for c in RESP_SETTINGS],
        F.when(F.col("tracheostomy").isNotNull(),
               F.struct(F.lit("RESP//tracheostomy").alias("code"), F.col("tracheostomy").cast("double").alias("v"))),
    ]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def _respiratory(df):
    """Every entry of a row becomes a separate event (an unpivot)."""
    ex = df.select("hospitalization_id", "_t", F.explode(_respiratory_entries()).alias("e"))
    return ex.select("hospitalization_id", "_t", F.col("e")["code"].alias("code"),
                     F.col("e")["v"].alias("numeric_value"), _null_string().alias("text_value"))


def _assessments(df):
    return df.select("hospitalization_id", "_t", _code("PA", norm("assessment_category")).alias("code"),
                     F.col("numerical_value").alias("numeric_value"), F.col("categorical_value").alias("text_value"))


def _meds(prefix):
    def emit(df):
        return df.select("hospitalization_id", "_t",
                         _code(prefix, norm("med_category"), trim_lower("med_dose_unit"), norm("mar_action_name"))
                         .alias("code"),
                         F.col("med_dose").alias("numeric_value"), _null_string().alias("text_value"))
    return emit


def default_domains() -> list[Domain]:
    return [
        Domain("vitals", "clif_vitals", "recorded_dttm", "vital_category", _vitals),
        Domain("labs", "clif_labs", "lab_result_dttm", "lab_category", _labs),
        Domain("respiratory", "clif_respiratory_support", "recorded_dttm", None, _respiratory),
        Domain("assessments", "clif_patient_assessments", "recorded_dttm", "assessment_category", _assessments,
               DEFAULT_ASSESSMENTS),
        Domain("meds_continuous", "clif_medication_admin_continuous", "admin_dttm", "med_category",
               _meds("MED_CON")),
        Domain("meds_intermittent", "clif_medication_admin_intermittent", "admin_dttm", "med_category",
               _meds("MED_INT")),
    ]


def domains_from_settings(settings: dict) -> list[Domain]:
    """Domains to extract from a settings mapping such as ``{"vitals": {}, "assessments": {"categories": [...]}}``.

    Only the named domains are extracted; ``{}`` keeps every category of a domain, otherwise
    only ``categories``, compared after both are normalised ("GCS Total" is gcs_total). In the
    respiratory domain, a category is the name of a setting, such as "peep_set" or "device_category".
    """
    known = {d.name: d for d in default_domains()}
    out = []
    for name, opts in settings.items():
        d = known[name]
        cats = (opts or {}).get("categories")
        out.append(Domain(d.name, d.table, d.time_col, d.category_col, d.emit,
                          [norm_text(c) for c in cats] if cats else None))
    return out


def domain_by_name(name: str) -> Domain:
    return {d.name: d for d in default_domains()}[name]


def domain_settings(domains: list[Domain]) -> list:
    """Settings that change the events a domain emits (for the store's manifest key)."""
    return [[d.name, d.table, d.time_col, d.category_col, d.categories] for d in domains]


def has_event(domain: Domain) -> Column:
    """Whether a raw row of the domain holds anything to extract, whatever its stay and time."""
    if domain.category_col:
        wanted = F.trim(domain.category_col) != ""
        if domain.categories is not None:
            wanted &= norm(domain.category_col).isin(domain.categories)
        return F.coalesce(wanted, F.lit(False))
    kept = lambda e: F.lit(True) if domain.categories is None else F.split(e["code"], "//")[1].isin(domain.categories)
    return F.exists(_respiratory_entries(), kept)


def emit_domain(raw: DataFrame, domain: Domain, index: DataFrame, zone: str) -> DataFrame:
    """Events of one domain for every stay in the index (repeats kept)."""
    rows = raw.filter(F.col(domain.time_col).isNotNull() & F.col("hospitalization_id").isNotNull())
    if domain.category_col:
        rows = rows.filter(has_event(domain))
    rows = rows.withColumn("_t", to_site_time(domain.time_col, zone))
    ev = domain.emit(rows)
    if not domain.category_col and domain.categories is not None:
        ev = ev.filter(F.split("code", "//")[1].isin(domain.categories))
    idx = index.select("hospitalization_id", "hospitalization_join_id", F.col("patient_id").alias("subject_id"))
    return ev.join(idx, "hospitalization_id").select(
        "subject_id", F.col("_t").alias("time"), "code", "numeric_value", "text_value",
        "hospitalization_id", "hospitalization_join_id")


def assemble_events(raw_tables, index: DataFrame, zone: str, domains: list[Domain] | None = None) -> DataFrame:
    """Union of all domains' events (the event store's rows)."""
    domains = domains or default_domains()
    index = broadcast_if_small(index.select("hospitalization_id", "hospitalization_join_id", "patient_id"))
    parts = [emit_domain(raw_tables[d.table], d, index, zone) for d in domains]
    return reduce(DataFrame.unionByName, parts).select(*EVENT_COLUMNS)


def diagnosis_events(dx: DataFrame, hosp: DataFrame, index: DataFrame, zone: str) -> DataFrame:
    """HOSP_DX//format//CODE at the stay's discharge time. Never part of the event store."""
    stays = (hosp.filter(F.col("discharge_dttm").isNotNull())
             .select("hospitalization_id", to_site_time("discharge_dttm", zone).alias("time")))
    idx = index.select("hospitalization_id", "hospitalization_join_id", F.col("patient_id").alias("subject_id"))
    return (dx.filter(F.trim("diagnosis_code") != "")
            .join(stays, "hospitalization_id").join(idx, "hospitalization_id")
            .select("subject_id", "time",
                    F.concat_ws("//", F.lit("HOSP_DX"), F.trim("diagnosis_code_format"),
                                F.upper(F.trim("diagnosis_code"))).alias("code"),
                    _null_double().alias("numeric_value"), _null_string().alias("text_value"),
                    "hospitalization_id", "hospitalization_join_id"))


def convert_dose_units(meds: DataFrame, rules: DataFrame) -> DataFrame:
    """Doses in preferred units from a rule table; rows without a usable rule keep their unit.

    A rule matches on normalised drug and exact trimmed unit and needs a factor;
    among several the smallest to_unit wins. The rule table is small by nature
    (one row per drug and unit) and is broadcast.
    """
    usable = (rules.filter(F.col("factor").isNotNull())
              .groupBy("med_category", "from_unit")
              .agg(F.min(F.struct("to_unit", "factor")).alias("_r")))
    m = meds.select("hospitalization_id", "admin_dttm", norm("med_category").alias("med_category"),
                    "med_dose", F.trim("med_dose_unit").alias("_unit"))
    usable = broadcast_if_small(usable)
    j = m.join(usable,
               (m["med_category"] == usable["med_category"]) & (m["_unit"] == usable["from_unit"]), "left")
    hit = F.col("_r").isNotNull()
    return j.select("hospitalization_id", "admin_dttm", m["med_category"],
                    F.when(hit, F.col("med_dose") * F.col("_r")["factor"]).otherwise(F.col("med_dose")).alias("dose"),
                    F.when(hit, F.col("_r")["to_unit"]).otherwise(F.col("_unit")).alias("dose_unit"),
                    hit.alias("converted"))


def restrict_events(events: DataFrame, encounters: DataFrame) -> DataFrame:
    """Events whose encounter is among ``encounters`` (sibling stays included)."""
    keys = broadcast_if_small(encounters.select("hospitalization_join_id").distinct())
    return (events.filter(F.col("hospitalization_join_id").isNotNull())
            .join(keys, "hospitalization_join_id", "left_semi").select(*events.columns))


def code_lookup(descriptions: DataFrame) -> DataFrame:
    """(key, description) of a lookup table kept by hand: one description per code, the smallest if there are several.

    Codes are compared without outer white space and in lower case; blank descriptions are left out.
    """
    text = F.btrim("description", F.lit(WHITE_SPACE))
    return descriptions.select(lookup_key("code").alias("key"), text.alias("description")).filter(
        "description <> ''").groupBy("key").agg(F.min("description").alias("description"))


def lookup_key(code: str) -> Column:
    return F.lower(F.btrim(code, F.lit(WHITE_SPACE)))


def code_registry(events: DataFrame, concept_version: str = "site-local", descriptions: DataFrame | None = None,
                  floor: int = 10) -> DataFrame:
    """One row per raw code: count floored at ``floor``, value-kind flags, parents, description.

    ``descriptions`` (code, description) is looked up as ``code_lookup`` reads it.
    """
    from ..functions.codes import parent_codes
    reg = events.filter(F.col("code").isNotNull()).groupBy("code").agg(
        F.greatest(F.count(F.lit(1)), F.lit(floor)).cast("long").alias("event_count"),
        F.bool_or(F.col("numeric_value").isNotNull()).alias("is_numeric_value"),
        F.bool_or(F.col("text_value").isNotNull()).alias("is_text_value"))
    if descriptions is not None:
        reg = reg.withColumn("key", lookup_key("code")).join(broadcast_if_small(code_lookup(descriptions)), "key", "left")
    else:
        reg = reg.withColumn("description", _null_string())
    return reg.select("code", "description", parent_codes("code").alias("parent_codes"),
                      F.lit(concept_version).alias("concept_version"), "event_count",
                      "is_numeric_value", "is_text_value")
