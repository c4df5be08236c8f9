"""Compare each query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest

from swipewatch.queries import (
    audits,
    evaluation,
    ingestion,
    monitoring,
    preparation,
    rules,
    scoring,
    training,
    velocity,
)
from tests.support import assert_matches_sql

QUERY_SQL_PAIRS = [
    (ingestion.parse_messages, ingestion.PARSED_MESSAGES_SQL),
    (ingestion.stream_enrich_land, ingestion.DAILY_FLAGGED_MESSAGES_SQL),
    (ingestion.backfill_risk_features, ingestion.FLAGGED_PAYMENTS_SQL),
    (ingestion.land_legacy_transactions, ingestion.LEGACY_PAYMENTS_SQL),
    (ingestion.quarantine_messages, ingestion.REJECTED_MESSAGES_SQL),
    (ingestion.unify_message_layouts, ingestion.UNIFIED_PAYMENTS_SQL),
    (ingestion.append_by_event_date, ingestion.LOADS_BY_EVENT_DATE_SQL),
    (ingestion.late_message_audit, ingestion.MESSAGE_LAGS_SQL),
    (ingestion.stream_restart_recovery, ingestion.RECOVERED_MESSAGES_SQL),
    (ingestion.stream_first_deliveries, ingestion.DEDUPLICATED_PAYMENTS_SQL),
    (ingestion.storage_write_check, ingestion.STORAGE_CHECK_SQL),
    (velocity.sliding_window_counts, velocity.SLIDING_COUNTS_SQL),
    (velocity.tumbling_window_counts, velocity.FIXED_COUNTS_SQL),
    (velocity.velocity_closed_windows, velocity.CLOSED_WINDOW_COUNTS_SQL),
    (velocity.peak_sliding_velocity, velocity.PEAK_COUNTS_SQL),
    (velocity.user_window_fanout, velocity.USER_WINDOW_SUMMARY_SQL),
    (velocity.rolling_five_minute_counts, velocity.ROLLING_COUNTS_SQL),
    (velocity.rapid_burst_episodes, velocity.BURST_EPISODES_SQL),
    (velocity.sliding_window_verdicts, velocity.STORED_WINDOW_RISK_SQL),
    (velocity.stream_sliding_risk, velocity.WINDOW_RISK_SQL),
    (velocity.stream_peak_risk, velocity.PEAK_RISK_SQL),
    (velocity.stream_final_window_counts, velocity.FINAL_SLIDING_COUNTS_SQL),
    (rules.usd_static_flags, rules.STATIC_FLAGS_SQL),
    (rules.user_amount_profiles, rules.AMOUNT_PROFILES_SQL),
    (rules.user_merchant_counts, rules.MERCHANT_COUNTS_SQL),
    (rules.usd_amount_anomalies, rules.USD_ANOMALIES_SQL),
    (rules.compare_rule_versions, rules.RULE_COMPARISON_SQL),
    (rules.batch_scope_effect, rules.FLAGS_BY_BATCH_SCOPE_SQL),
    (rules.stream_history_flags, rules.HISTORY_FLAGS_SQL),
    (rules.stream_user_profiles, rules.STREAMED_PROFILES_SQL),
    (audits.check_landed_features, audits.NULL_COUNTS_SQL),
    (audits.null_profile_by_date, audits.NULLS_BY_DATE_SQL),
    (audits.incomplete_rows_report, audits.MISSING_FIELD_PATTERNS_SQL),
    (audits.validate_scoring_inputs, audits.SCORING_READINESS_SQL),
    (audits.repeated_landings_audit, audits.DUPLICATE_PAYMENTS_SQL),
    (audits.flag_combination_rates, audits.FRAUD_BY_FLAGS_SQL),
    (audits.daily_risk_summary, audits.EXPOSURE_BY_DAY_SQL),
    (audits.daily_review_queue, audits.RISKIEST_USERS_SQL),
    (preparation.calendar_features, preparation.CALENDAR_FEATURES_SQL),
    (preparation.prepare_scaled_features, preparation.SCALED_FEATURES_SQL),
    (preparation.prepare_model_ready, preparation.MODEL_READY_SQL),
    (preparation.median_impute, preparation.MEDIAN_IMPUTED_SQL),
    (preparation.apply_saved_scaler, preparation.RECENT_SCALED_FEATURES_SQL),
    (preparation.class_weights, preparation.CLASS_WEIGHTS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRICES_SQL),
    (evaluation.per_label_metrics, evaluation.CLASS_METRICS_SQL),
    (evaluation.roc_auc_exact, evaluation.ROC_AUC_SQL),
    (evaluation.precision_recall_curve, evaluation.PRECISION_RECALL_CURVE_SQL),
    (evaluation.best_threshold_report, evaluation.BEST_THRESHOLDS_SQL),
    (monitoring.monitor_fraud_ratio, monitoring.FRAUD_RATIO_SQL),
    (monitoring.run_date_alerts, monitoring.DAILY_ALERTS_SQL),
    (monitoring.stream_running_fraud_ratio, monitoring.CUMULATIVE_ALERTS_SQL),
    (monitoring.inference_run_summary, monitoring.SCORING_RUNS_SQL),
    (monitoring.rethreshold_prediction_date, monitoring.RETHRESHOLDED_PREDICTIONS_SQL),
    (monitoring.latest_predictions, monitoring.CURRENT_PREDICTIONS_SQL),
    (monitoring.prediction_flips, monitoring.PREDICTION_CHANGES_SQL),
    (monitoring.prediction_label_agreement, monitoring.LABEL_AGREEMENT_SQL),
    (monitoring.unscored_backlog, monitoring.NEVER_SCORED_SQL),
    (scoring.score_logistic_run, scoring.LOGISTIC_PREDICTIONS_SQL),
    (scoring.score_production_model, scoring.PRODUCTION_PREDICTIONS_SQL),
    (scoring.score_and_monitor, scoring.RESCORED_DATES_SQL),
    (scoring.score_with_supplied_model, scoring.SCORECARD_PREDICTIONS_SQL),
    (scoring.score_landed_by_function, scoring.STORED_SCORECARD_PREDICTIONS_SQL),
    (scoring.train_serve_skew, scoring.NULL_HANDLING_SQL),
    (scoring.compare_staging_model, scoring.MODEL_COMPARISON_SQL),
    (scoring.stream_model_alerts, scoring.PREDICTED_FRAUDS_SQL),
    (training.list_experiment_runs, training.NUMBERED_RUNS_SQL),
    (training.run_metrics_report, training.FINAL_METRICS_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_stress_config(
    strained, awkward_dir, query, sql
):
    assert_matches_sql(query(strained, awkward_dir), sql, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    if query is scoring.score_logistic_run:
        with pytest.raises(ValueError, match="empty"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
