"""Shared, lazily built frames of one site run (index, profile, cohorts, events)."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.timecols import SITE_ZONE
from ..operators import cohorts as C
from ..operators import encounters as E
from ..operators import events as EV
from ..operators import grids as G
from ..session import checkpoint, work_root
from ..sources.site_tables import SiteTables, source_listing
from ..sources.store import read_manifest, store_once


class Site:
    """Everything derived from one site's raw tables, computed at most once per run.

    Parameters are the library's named choices: the site zone, the stitching gap,
    the daily prediction hour and the train fraction. With ``split_dates`` (last day of
    training, first day of testing), encounters are split by these dates instead, and the
    cohorts are stored apart from the usual ones.
    """

    def __init__(self, spark: SparkSession, site_dir: str, zone: str = SITE_ZONE, gap_hours: float = 6.0,
                 daily_hour: int = 7, train_fraction: float = 0.75,
                 split_dates: tuple[str, str] | None = None):
        self.spark, self.site_dir, self.zone = spark, site_dir, zone
        self.gap_hours, self.daily_hour, self.train_fraction = gap_hours, daily_hour, train_fraction
        self.split_dates = split_dates
        self.tables = SiteTables(spark, site_dir)

    def _shared(self, name: str, build: Callable[[], DataFrame], tables: list) -> DataFrame:
        """Write a table every task shares once per site run, keyed by its inputs and settings."""
        key = {"sources": source_listing(self.spark, self.site_dir, tables),
               "settings": [self.zone, self.gap_hours]}
        return store_once(self.spark, build, f"{work_root(self.spark, self.site_dir)}/shared/{name}", key)

    # encounters ---------------------------------------------------------
    @cached_property
    def index(self) -> DataFrame:
        """Encounter index, stitched once and stored for every task and domain."""
        return self._shared("encounter_index", lambda: E.stitch_encounters(self.tables.hospitalization, self.gap_hours),
                            ["clif_hospitalization"])

    @cached_property
    def profile(self) -> DataFrame:
        def build():
            members = E.encounter_members(self.tables.hospitalization, self.index, self.zone)
            return C.encounter_profile(members, self.tables.patient)
        return self._shared("encounter_profile", build, ["clif_hospitalization", "clif_patient"])

    @cached_property
    def icu_instants(self) -> DataFrame:
        return self._shared("icu_intervals",
                            lambda: E.icu_intervals(self.tables.adt, self.tables.hospitalization, self.index),
                            ["clif_hospitalization", "clif_adt"])

    @cached_property
    def icu(self) -> DataFrame:
        return E.icu_segments(self.icu_instants, self.zone)

    # grids ----------------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        return G.daily_grid(self.icu, self.daily_hour)

    @cached_property
    def hourly(self) -> DataFrame:
        return G.hourly_grid(G.encounter_bounds(self.tables.hospitalization, self.index, self.zone))

    # cohorts --------------------------------------------------------------
    COHORT_TABLES = ["clif_patient", "clif_hospitalization", "clif_adt", "clif_respiratory_support",
                     "clif_medication_admin_intermittent"]

    @cached_property
    def cohort_key(self) -> dict:
        return {"sources": source_listing(self.spark, self.site_dir, self.COHORT_TABLES),
                "settings": [self.zone, self.gap_hours, self.daily_hour, self.split_dates and list(self.split_dates) or self.train_fraction]}

    @property
    def area(self) -> str:
        """Folder, within the site-local area, of what depends on the split."""
        return f"split_{'_'.join(self.split_dates)}/" if self.split_dates else ""

    def cohort_path(self, task: str) -> str:
        return f"{work_root(self.spark, self.site_dir)}/site_local/{self.area}{task}/cohort"

    def _store(self, task: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Each task cohort is written once to the site-local area and read back by every job."""
        return store_once(self.spark, build, self.cohort_path(task), self.cohort_key)

    def has_cohort(self, task: str) -> bool:
        """Whether the task's cohort is stored already."""
        m = read_manifest(self.spark, self.cohort_path(task))
        return bool(m and m["key"] == self.cohort_key)

    def _finish(self, rows: DataFrame, label_col: str) -> DataFrame:
        split = C.date_split(rows, *self.split_dates) if self.split_dates else C.block_split(rows, self.train_fraction).drop("first_prediction_dttm")
        return rows.join(split, "hospitalization_join_id").select(*C.cohort_columns(label_col))

    @cached_property
    def mortality_keys(self) -> DataFrame:
        return C.prediction_keys(self.daily, self.profile)

    @cached_property
    def mortality(self) -> DataFrame:
        def build():
            rows = self.mortality_keys.join(C.died_in_encounter(self.tables.hospitalization, self.index),
                                            "hospitalization_join_id", "left")
            return self._finish(rows, "label_mortality")
        return self._store("mortality", build)

    @cached_property
    def ltach(self) -> DataFrame:
        def build():
            lab = C.ltach_discharge(self.tables.hospitalization, self.index)
            return (self.mortality.drop("label_mortality").join(lab, "hospitalization_join_id", "left")
                    .select(*C.cohort_columns("label_ltach")))
        return self._store("ltach", build)

    @cached_property
    def extubation(self) -> DataFrame:
        def build():
            # one row per encounter, found from all respiratory rows: kept, as the split needs them too
            rows = checkpoint(C.extubation_events(self.tables.respiratory, self.tables.hospitalization, self.index, self.zone))
            return self._finish(C.prediction_keys(rows, self.profile, number_windows=False), "label_extubation_failure_24h")
        return self._store("extubation_failure", build)

    @cached_property
    def onset(self) -> DataFrame:
        return C.antibiotic_onset(self.tables.meds_intermittent, self.tables.hospitalization, self.index, self.zone)

    @cached_property
    def sepsis(self) -> DataFrame:
        def build():
            return self._finish(C.sepsis_rows(C.prediction_keys(self.hourly, self.profile), self.onset), "label_sepsis_6h")
        return self._store("sepsis", build)

    @cached_property
    def readmission(self) -> DataFrame:
        def build():
            return self._finish(C.prediction_keys(C.readmission_rows(self.icu), self.profile, number_windows=False), "label_icu_readmission")
        return self._store("icu_readmission", build)

    def cohort(self, task: str) -> DataFrame:
        return {"mortality": lambda: self.mortality, "ltach": lambda: self.ltach,
                "extubation_failure": lambda: self.extubation, "sepsis": lambda: self.sepsis,
                "icu_readmission": lambda: self.readmission}[task]()

    @cached_property
    def cohorts(self) -> DataFrame:
        return C.union_tasks({t: self.cohort(t) for t in C.TASKS})

    # events ---------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """Standardised events of every stay (not yet written)."""
        return EV.assemble_events(self.tables, self.index, self.zone)
