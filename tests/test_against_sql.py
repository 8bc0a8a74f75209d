"""Each query against its reference SQL in DuckDB, on the small tables and on the odd rows."""

import os

import pytest

from cohortspark.plans import cohort_jobs, cohort_sql, event_jobs, event_sql, feature_jobs, report_jobs, report_sql
from cohortspark.streaming import jobs as stream_jobs

from .compare import assert_same
from .conftest import data_dir, duck

PAIRS = [
    (cohort_jobs.stitch_encounters, cohort_sql.STITCH_ENCOUNTERS_SQL),
    (cohort_jobs.icu_segments, cohort_sql.ICU_SEGMENTS_SQL),
    (cohort_jobs.daily_grid, cohort_sql.DAILY_GRID_SQL),
    (cohort_jobs.hourly_grid, cohort_sql.HOURLY_GRID_SQL),
    (cohort_jobs.block_split, cohort_sql.BLOCK_SPLIT_SQL),
    (cohort_jobs.prediction_keys, cohort_sql.PREDICTION_KEYS_SQL),
    (cohort_jobs.cohort_mortality, cohort_sql.COHORT_MORTALITY_SQL),
    (cohort_jobs.cohort_ltach, cohort_sql.COHORT_LTACH_SQL),
    (cohort_jobs.antibiotic_onset, cohort_sql.ANTIBIOTIC_ONSET_SQL),
    (cohort_jobs.cohort_sepsis, cohort_sql.COHORT_SEPSIS_SQL),
    (cohort_jobs.cohort_extubation, cohort_sql.COHORT_EXTUBATION_SQL),
    (cohort_jobs.cohort_readmission, cohort_sql.COHORT_READMISSION_SQL),
    (cohort_jobs.localize_time, cohort_sql.LOCALIZE_TIME_SQL),
    (cohort_jobs.attach_encounter, cohort_sql.ATTACH_ENCOUNTER_SQL),
    (cohort_jobs.expand_members, cohort_sql.EXPAND_MEMBERS_SQL),
    (cohort_jobs.date_split, cohort_sql.DATE_SPLIT_SQL),
    (feature_jobs.hourly_point_in_time_counts, event_sql.HOURLY_POINT_IN_TIME_COUNTS_SQL),
    (event_jobs.encounter_summary, event_sql.ENCOUNTER_SUMMARY_SQL),
    (event_jobs.events_vitals, event_sql.EVENTS_VITALS_SQL),
    (event_jobs.events_labs, event_sql.EVENTS_LABS_SQL),
    (event_jobs.events_respiratory, event_sql.EVENTS_RESPIRATORY_SQL),
    (event_jobs.events_assessments, event_sql.EVENTS_ASSESSMENTS_SQL),
    (event_jobs.events_meds_continuous, event_sql.EVENTS_MEDS_CONTINUOUS_SQL),
    (event_jobs.events_meds_intermittent, event_sql.EVENTS_MEDS_INTERMITTENT_SQL),
    (event_jobs.events_diagnoses, event_sql.EVENTS_DIAGNOSES_SQL),
    (event_jobs.convert_dose_units, event_sql.CONVERT_DOSE_UNITS_SQL),
    (event_jobs.build_event_store, event_sql.BUILD_EVENT_STORE_SQL),
    (event_jobs.code_map, event_sql.CODE_MAP_SQL),
    (event_jobs.build_vocab, event_sql.BUILD_VOCAB_SQL),
    (event_jobs.code_registry, event_sql.CODE_REGISTRY_SQL),
    (event_jobs.code_registry_descriptions, event_sql.CODE_REGISTRY_DESCRIPTIONS_SQL),
    (event_jobs.check_time_zone, event_sql.CHECK_TIME_ZONE_SQL),
    (event_jobs.trace_raw_rows, event_sql.TRACE_RAW_ROWS_SQL),
    (event_jobs.restrict_events, event_sql.RESTRICT_EVENTS_SQL),
    (feature_jobs.point_in_time_counts, event_sql.POINT_IN_TIME_COUNTS_SQL),
    (report_jobs.threshold_predictions, report_sql.THRESHOLD_PREDICTIONS_SQL),
    (report_jobs.auroc, report_sql.AUROC_SQL),
    (report_jobs.episodic_view, report_sql.EPISODIC_VIEW_SQL),
    (report_jobs.landmark_view, report_sql.LANDMARK_VIEW_SQL),
    (report_jobs.peak_view, report_sql.PEAK_VIEW_SQL),
    (report_jobs.evaluation_rows, report_sql.EVALUATION_ROWS_SQL),
    (report_jobs.roc_curve, report_sql.ROC_CURVE_SQL),
    (report_jobs.pr_curve, report_sql.PR_CURVE_SQL),
    (report_jobs.auprc, report_sql.AUPRC_SQL),
    (report_jobs.discrimination_by_lead, report_sql.DISCRIMINATION_BY_LEAD_SQL),
    (report_jobs.operating_point, report_sql.OPERATING_POINT_SQL),
    (report_jobs.reliability_bins, report_sql.RELIABILITY_BINS_SQL),
    (report_jobs.suppress_small_cells, report_sql.SUPPRESS_SMALL_CELLS_SQL),
    (report_jobs.calibration_summary, report_sql.CALIBRATION_SUMMARY_SQL),
    (report_jobs.decision_curve, report_sql.DECISION_CURVE_SQL),
    (report_jobs.fairness_metrics, report_sql.FAIRNESS_METRICS_SQL),
    (report_jobs.fairness_gaps, report_sql.FAIRNESS_GAPS_SQL),
    (report_jobs.lead_time_sensitivity, report_sql.LEAD_TIME_SENSITIVITY_SQL),
    (report_jobs.median_lead_time, report_sql.MEDIAN_LEAD_TIME_SQL),
    (report_jobs.risk_trajectory, report_sql.RISK_TRAJECTORY_SQL),
    (stream_jobs.stream_event_append, event_sql.STREAM_EVENT_APPEND_SQL),
    (stream_jobs.stream_hourly_counts, event_sql.STREAM_HOURLY_COUNTS_SQL),
    (stream_jobs.stream_score_monitor, report_sql.STREAM_SCORE_MONITOR_SQL),
]

SITES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SITES)
def site(request):
    d = os.path.join(data_dir(), request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d, duck(d)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, site, query, sql):
    d, con = site
    expected = con.execute(sql).df()
    assert_same(query(spark, d), expected)
