"""Compare every deterministic plan with its equivalent SQL query run in DuckDB."""

from __future__ import annotations

import pytest

from scoreyard.plans import (
    biopsies,
    biopsies_sql,
    energy,
    energy_sql,
    models,
    models_sql,
    patients,
    patients_sql,
    reviews,
    reviews_sql,
    topics,
    topics_sql,
    trips,
    trips_sql,
)
from tests.compare import assert_same_rows, run_sql

FULL_RESULT_SQL = {
    trips.load_trip_csv: trips_sql.TYPED_TRIPS,
    trips.index_trip_bases: trips_sql.BASE_INDEX,
    trips.refine_trip_centres: trips_sql.REFINED_CENTRES,
    trips.assign_trip_clusters: trips_sql.TRIPS_WITH_ZONE,
    trips.serve_trip_clusters_to_table: trips_sql.MESSAGES_WITH_ZONE,
    trips.stream_cluster_window_counts: trips_sql.HOURLY_ZONE_COUNTS,
    trips.trip_cluster_hourly_demand: trips_sql.WEEKLY_ZONE_DEMAND,
    trips.top_bases_per_cluster: trips_sql.TOP_BASES,
    trips.farthest_places_per_cluster: trips_sql.FARTHEST_PLACES,
    trips.trip_cluster_profile: trips_sql.ZONE_PROFILES,
    trips.trip_cluster_silhouette: trips_sql.MEAN_SILHOUETTES,
    trips.trip_cluster_migration: trips_sql.ZONE_MIGRATION,
    biopsies.load_biopsy_csv: biopsies_sql.TYPED_BIOPSIES,
    biopsies.infer_biopsy_csv_types: biopsies_sql.INFERRED_COLUMN_TYPES,
    biopsies.prepare_biopsy_training_set: biopsies_sql.TRAINING_SET,
    biopsies.split_biopsies_by_sample: biopsies_sql.SPLIT_BY_SAMPLE,
    biopsies.biopsy_feature_moments: biopsies_sql.MEASURE_MOMENTS,
    biopsies.score_biopsies_logistic: biopsies_sql.LOGISTIC_SCORES,
    biopsies.score_biopsies_network: biopsies_sql.NETWORK_SCORES,
    biopsies.evaluate_biopsy_models: biopsies_sql.MODEL_QUALITY,
    biopsies.biopsy_roc_curve: biopsies_sql.ROC_CURVE,
    biopsies.biopsy_calibration: biopsies_sql.CALIBRATION_BANDS,
    patients.parse_consult_messages: patients_sql.TYPED_CONSULTS,
    patients.patient_model_disagreements: patients_sql.MODEL_DISAGREEMENTS,
    patients.screening_feature_drift: patients_sql.MEASURE_DRIFT,
    patients.stream_positive_rate_by_town: patients_sql.DAILY_POSITIVE_RATES,
    energy.load_energy_csv: energy_sql.TYPED_READINGS,
    energy.assemble_energy_features: energy_sql.FEATURE_VECTORS,
    energy.score_energy_trees: energy_sql.SCORED_READINGS,
    energy.rescore_energy_messages: energy_sql.BACKFILLED_SCORES,
    energy.stream_latest_site_forecast: energy_sql.LATEST_SITE_FORECASTS,
    energy.stream_energy_error_monitor: energy_sql.DAILY_ERRORS,
    energy.energy_monthly_actual_vs_predicted: energy_sql.MONTHLY_USE,
    energy.evaluate_energy_trees: energy_sql.MODEL_ERRORS,
    energy.energy_error_by_round: energy_sql.ERROR_BY_TREE_COUNT,
    reviews.publish_review_lines: reviews_sql.PUBLISHED_LINES,
    reviews.serve_reviews_to_table: reviews_sql.LATEST_SCORED_MESSAGES,
    reviews.merge_review_messages: reviews_sql.MERGED_REVIEWS,
    reviews.preview_scored_reviews: reviews_sql.FIRST_SCORED_REVIEWS,
    reviews.find_five_star_product_reviews: reviews_sql.FIRST_FIVE_STAR_REVIEWS,
    reviews.find_true_negative_reviews: reviews_sql.FIRST_TRUE_NEGATIVES,
    reviews.review_sentiment_by_product: reviews_sql.SENTIMENT_BY_PRODUCT,
    reviews.evaluate_review_sentiment: reviews_sql.SENTIMENT_QUALITY,
    topics.audit_message_fields: topics_sql.FIELD_USAGE,
    topics.topic_offset_progress: topics_sql.OFFSET_PROGRESS,
    topics.route_bad_messages: topics_sql.REJECTED_MESSAGES,
    topics.subscribe_from_latest: topics_sql.MESSAGES_AFTER_BACKLOG,
    topics.drop_resent_messages: topics_sql.DEDUPLICATED_MESSAGES,
    topics.serve_all_topics: topics_sql.PREDICTIONS_OF_ALL_TOPICS,
    topics.audit_scorer_delivery: topics_sql.COMPLETE_TRIP_DELIVERY,
    topics.repair_scorer_results: topics_sql.REPAIRED_RESULTS,
    models.model_store_round_trip: models_sql.MEAN_SCORE_BY_SLOT,
    models.export_standard_models: models_sql.SCORES_OF_EXPORTED_MODELS,
}
# These plans also return processing times or JSON text, which the SQL leaves out.
PARTIAL_RESULT_SQL = {
    trips.publish_trips_as_messages: trips_sql.PUBLISHED_TRIP_FIELDS,
    patients.serve_screenings_logistic: patients_sql.SCORED_SCREENINGS,
    patients.serve_consults_network: patients_sql.SCORED_CONSULTS,
    energy.serve_energy_trees: energy_sql.SCORED_MESSAGES,
    topics.catch_up_topic_backlog: topics_sql.ZONES_OF_ALL_TRIP_MESSAGES,
}


@pytest.fixture(params=["odd_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("plan", FULL_RESULT_SQL)
def test_full_result_matches_sql(spark, folder, plan):
    assert_same_rows(
        plan(spark, folder).toArrow(), run_sql(folder, FULL_RESULT_SQL[plan])
    )


@pytest.mark.parametrize("plan", PARTIAL_RESULT_SQL)
def test_deterministic_columns_match_sql(spark, folder, plan):
    expected = run_sql(folder, PARTIAL_RESULT_SQL[plan])
    assert_same_rows(
        plan(spark, folder).select(*expected.column_names).toArrow(), expected
    )
