"""Map each job whose result can be expressed in SQL to its reference query."""

from holdfast.plans import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    preprocessing,
    preprocessing_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)
from holdfast.streaming import ingestion as streaming_ingestion
from holdfast.streaming import monitoring as streaming_monitoring
from holdfast.streaming import results_sql
from holdfast.streaming import serving as streaming_serving

REFERENCE_QUERIES = {
    ingestion.ingest_extracts: ingestion_sql.DELIVERY_AUDIT,
    ingestion.load_raw_zone: ingestion_sql.RAW_ZONE,
    ingestion.upsert_customer_table: ingestion_sql.CUSTOMER_TABLE,
    ingestion.infer_column_types: ingestion_sql.COLUMN_TYPES,
    ingestion.standardise_headers: ingestion_sql.STANDARD_HEADERS,
    ingestion.check_scoring_columns: ingestion_sql.SCORING_COLUMNS,
    ingestion.export_customers_csv: ingestion_sql.EXPORTED_CUSTOMERS,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    cleaning.duplicate_report: cleaning_sql.DUPLICATE_COUNTS,
    cleaning.cast_failures: cleaning_sql.CAST_FAILURES,
    cleaning.missing_value_plan: cleaning_sql.MISSING_VALUE_PLAN,
    cleaning.fill_with_other_strategies: cleaning_sql.IMPUTED_BY_OTHER_STRATEGIES,
    cleaning.fill_within_campaign: cleaning_sql.IMPUTED_WITHIN_CAMPAIGN,
    cleaning.check_campaign_rows: cleaning_sql.VALIDATED_CAMPAIGN_ROWS,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.derive_features_unfilled: features_sql.UNIMPUTED_FEATURES,
    features.derive_features_per_file: features_sql.FEATURES_PER_FILE,
    features.feature_distributions: features_sql.FEATURE_DISTRIBUTIONS,
    features.churn_by_segment: features_sql.SEGMENT_CHURN,
    exploration.eda_checklist: exploration_sql.CHECKLIST,
    exploration.summarise_dataset: exploration_sql.DATASET_SUMMARY,
    exploration.profile_columns: exploration_sql.COLUMN_PROFILE,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.numeric_histograms: exploration_sql.HISTOGRAMS,
    exploration.boxplots_by_churn: exploration_sql.BOXPLOTS,
    exploration.correlation_pairs: exploration_sql.CORRELATIONS,
    exploration.categorical_summary: exploration_sql.CATEGORICAL_SUMMARY,
    exploration.category_by_churn: exploration_sql.CATEGORIES_BY_CHURN,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.preview_rows: exploration_sql.PREVIEW,
    preprocessing.stratified_split: preprocessing_sql.STRATIFIED_SPLIT,
    preprocessing.split_balance: preprocessing_sql.SPLIT_BALANCE,
    preprocessing.balanced_class_weights: preprocessing_sql.CLASS_WEIGHTS,
    preprocessing.fit_numeric_scalers: preprocessing_sql.NUMERIC_SCALERS,
    preprocessing.fit_category_encoders: preprocessing_sql.CATEGORY_ENCODERS,
    preprocessing.preprocess_customers: preprocessing_sql.CUSTOMER_VECTORS,
    preprocessing.training_matrix: preprocessing_sql.TRAINING_MATRIX,
    preprocessing.apply_saved_preprocessor: preprocessing_sql.SERVED_VECTORS,
    evaluation.evaluation_report: evaluation_sql.RUN_REPORT,
    evaluation.evaluate_saved_models: evaluation_sql.SAVED_MODEL_REPORT,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.confusion_cells: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_curve_points: evaluation_sql.ROC_POINTS,
    evaluation.pr_curve_points: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.threshold_for_recall: evaluation_sql.THRESHOLD_FOR_RECALL,
    evaluation.gain_deciles: evaluation_sql.GAIN_DECILES,
    evaluation.metrics_by_tenure_group: evaluation_sql.TENURE_GROUP_METRICS,
    tracking.session_leaderboard: tracking_sql.LEADERBOARD,
    tracking.metrics_against_previous_run: tracking_sql.PREVIOUS_RUN_COMPARISON,
    tracking.log_training_sessions: tracking_sql.EXPERIMENT_LOG,
    tracking.register_best_models: tracking_sql.REGISTERED_WINNERS,
    scoring.score_batch: scoring_sql.SCORED_BATCH,
    scoring.score_extract_files: scoring_sql.SCORED_FILES,
    scoring.campaign_score_summary: scoring_sql.CAMPAIGN_SUMMARY,
    scoring.campaign_outreach_list: scoring_sql.OUTREACH_LIST,
    scoring.campaign_hit_rates: scoring_sql.HIT_RATES,
    serving.answer_single_requests: serving_sql.SINGLE_RESPONSES,
    serving.answer_batch_requests: serving_sql.BATCH_RESPONSES,
    serving.answer_status_requests: serving_sql.STATUS_RESPONSES,
    serving.parse_request_records: serving_sql.REQUEST_RECORDS,
    serving.request_field_errors: serving_sql.FIELD_ERRORS,
    serving.caller_error_report: serving_sql.CALLER_ERRORS,
    serving.replay_with_model_history: serving_sql.REPLAYED_RESPONSES,
    monitoring.model_inventory: monitoring_sql.MODEL_INVENTORY,
    monitoring.compare_saved_models: monitoring_sql.MODEL_DISAGREEMENT,
    monitoring.serving_skew_numeric: monitoring_sql.NUMERIC_DRIFT,
    monitoring.unseen_categories: monitoring_sql.UNSEEN_CATEGORIES,
    streaming_ingestion.stream_ingest_extracts: results_sql.DAILY_DELIVERIES,
    streaming_serving.stream_score_requests: results_sql.RESPONSES,
    streaming_serving.stream_live_model_reload: results_sql.RESPONSES,
    streaming_serving.stream_service_health: results_sql.SERVICE_HEALTH,
    streaming_monitoring.stream_latest_risk: results_sql.LATEST_RISK,
    streaming_monitoring.stream_input_quality: results_sql.INPUT_QUALITY,
    streaming_monitoring.stream_running_metrics: results_sql.RUNNING_METRICS,
}
