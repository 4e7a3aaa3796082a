"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from stratus.plans import encoding, encoding_sql, preparation, preparation_sql, reports, reports_sql
from tests.oracle import assert_same, duck

CASES = {
    "build_observations": (preparation.build_observations, preparation_sql.BUILD_OBSERVATIONS_SQL),
    "station_series": (preparation.station_series, preparation_sql.STATION_SERIES_SQL),
    "unpivot_measures": (preparation.unpivot_measures, preparation_sql.UNPIVOT_MEASURES_SQL),
    "station_lookup": (preparation.station_lookup, preparation_sql.STATION_LOOKUP_SQL),
    "align_measures": (preparation.align_measures, preparation_sql.ALIGN_MEASURES_SQL),
    "attach_station": (preparation.attach_station, preparation_sql.ATTACH_STATION_SQL),
    "drop_incomplete": (preparation.drop_incomplete, preparation_sql.DROP_INCOMPLETE_SQL),
    "observation_projection": (preparation.observation_projection, preparation_sql.OBSERVATION_PROJECTION_SQL),
    "drop_unclassified": (preparation.drop_unclassified, preparation_sql.DROP_UNCLASSIFIED_SQL),
    "measure_coverage": (preparation.measure_coverage, preparation_sql.MEASURE_COVERAGE_SQL),
    "duplicate_timestamps": (preparation.duplicate_timestamps, preparation_sql.DUPLICATE_TIMESTAMPS_SQL),
    "classify_condition": (preparation.classify_condition, preparation_sql.CLASSIFY_CONDITION_SQL),
    "condition_flags": (preparation.condition_flags, preparation_sql.CONDITION_FLAGS_SQL),
    "unmatched_descriptions": (preparation.unmatched_descriptions, preparation_sql.UNMATCHED_DESCRIPTIONS_SQL),
    "ambiguous_descriptions": (preparation.ambiguous_descriptions, preparation_sql.AMBIGUOUS_DESCRIPTIONS_SQL),
    "column_profile": (preparation.column_profile, preparation_sql.COLUMN_PROFILE_SQL),
    "class_counts": (preparation.class_counts, preparation_sql.CLASS_COUNTS_SQL),
    "balance_fractions": (preparation.balance_fractions, preparation_sql.BALANCE_FRACTIONS_SQL),
    "class_balance_summary": (preparation.class_balance_summary, preparation_sql.CLASS_BALANCE_SUMMARY_SQL),
    "station_class_counts": (preparation.station_class_counts, preparation_sql.STATION_CLASS_COUNTS_SQL),
    "profile_by_class": (preparation.profile_by_class, preparation_sql.PROFILE_BY_CLASS_SQL),
    "city_profile": (preparation.city_profile, preparation_sql.CITY_PROFILE_SQL),
    "csv_sink_round_trip": (preparation.csv_sink_round_trip, preparation_sql.BUILD_OBSERVATIONS_SQL),
    "ingest_station_reports": (reports.ingest_station_reports, reports_sql.INGEST_STATION_REPORTS_SQL),
    "quarantine_station_reports": (reports.quarantine_station_reports, reports_sql.QUARANTINE_STATION_REPORTS_SQL),
    "superseded_readings": (reports.superseded_readings, reports_sql.SUPERSEDED_READINGS_SQL),
    "station_report_volume": (reports.station_report_volume, reports_sql.STATION_REPORT_VOLUME_SQL),
    "upsert_observations": (reports.upsert_observations, reports_sql.UPSERT_OBSERVATIONS_SQL),
    "latest_station_state": (reports.latest_station_state, reports_sql.LATEST_STATION_STATE_SQL),
    "feed_observations": (reports.feed_observations, reports_sql.FEED_OBSERVATIONS_SQL),
    "late_reports": (reports.late_reports, reports_sql.LATE_REPORTS_SQL),
    "station_measure_drift": (reports.station_measure_drift, reports_sql.STATION_MEASURE_DRIFT_SQL),
    "station_outages": (reports.station_outages, reports_sql.STATION_OUTAGES_SQL),
    "condition_counts": (reports.condition_counts, reports_sql.CONDITION_COUNTS_SQL),
    "label_index": (encoding.label_index, encoding_sql.LABEL_INDEX_SQL),
    "decode_label": (encoding.decode_label, encoding_sql.DECODE_LABEL_SQL),
    "encoder_statistics": (encoding.encoder_statistics, encoding_sql.ENCODER_STATISTICS_SQL),
    "category_index": (encoding.category_index, encoding_sql.CATEGORY_INDEX_SQL),
    "one_hot": (encoding.one_hot, encoding_sql.ONE_HOT_SQL),
    "assemble_features": (encoding.assemble_features, encoding_sql.ASSEMBLE_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
