"""Every job with reference SQL returns the same rows as that SQL, on two table sets."""

from __future__ import annotations

import pytest

from cardiolens.plans import exploration, ingest, modelling, monitoring, quality
from cardiolens.plans import reference_sql as ref

from .compare import assert_same

CASES = {
    "predictor_columns": (quality.predictor_columns, ref.PREDICTOR_COLUMNS_SQL),
    "null_indicator_flags": (quality.null_indicator_flags, ref.NULL_INDICATOR_FLAGS_SQL),
    "complete_exams": (quality.complete_exams, ref.COMPLETE_EXAMS_SQL),
    "numeric_cast": (quality.numeric_cast, ref.NUMERIC_CAST_SQL),
    "label_column": (quality.label_column, ref.LABEL_COLUMN_SQL),
    "category_standardize": (quality.category_standardize, ref.CATEGORY_STANDARDIZE_SQL),
    "category_fallback": (quality.category_fallback, ref.CATEGORY_FALLBACK_SQL),
    "null_audit": (quality.null_audit, ref.NULL_AUDIT_SQL),
    "total_missing": (quality.total_missing, ref.TOTAL_MISSING_SQL),
    "category_spelling_inventory": (quality.category_spelling_inventory, ref.CATEGORY_SPELLING_INVENTORY_SQL),
    "late_arrival_audit": (quality.late_arrival_audit, ref.LATE_ARRIVAL_AUDIT_SQL),
    "monthly_intake_counts": (quality.monthly_intake_counts, ref.MONTHLY_INTAKE_COUNTS_SQL),
    "site_profile": (quality.site_profile, ref.SITE_PROFILE_SQL),
    "scoring_request_validation": (quality.scoring_request_validation, ref.SCORING_REQUEST_VALIDATION_SQL),
    "category_drift_by_month": (quality.category_drift_by_month, ref.CATEGORY_DRIFT_BY_MONTH_SQL),
    "duplicate_record_audit": (quality.duplicate_record_audit, ref.DUPLICATE_RECORD_AUDIT_SQL),
    "site_code_drift": (quality.site_code_drift, ref.SITE_CODE_DRIFT_SQL),
    "model_accuracy_by_site": (monitoring.model_accuracy_by_site, ref.MODEL_ACCURACY_BY_SITE_SQL),
    "class_calibration": (monitoring.class_calibration, ref.CLASS_CALIBRATION_SQL),
    "exam_validation_quarantine": (quality.exam_validation_quarantine, ref.EXAM_VALIDATION_QUARANTINE_SQL),
    "keyed_split": (exploration.keyed_split, ref.KEYED_SPLIT_SQL),
    "split_class_counts": (exploration.split_class_counts, ref.SPLIT_CLASS_COUNTS_SQL),
    "summary_statistics": (exploration.summary_statistics, ref.SUMMARY_STATISTICS_SQL),
    "class_means": (exploration.class_means, ref.CLASS_MEANS_SQL),
    "class_moments": (exploration.class_moments, ref.CLASS_MOMENTS_SQL),
    "contingency_table": (exploration.contingency_table, ref.CONTINGENCY_TABLE_SQL),
    "chi_square_test": (exploration.chi_square_test, ref.CHI_SQUARE_TEST_SQL),
    "chi_square_all_codes": (exploration.chi_square_all_codes, ref.CHI_SQUARE_ALL_CODES_SQL),
    "anova_test": (exploration.anova_test, ref.ANOVA_TEST_SQL),
    "anova_all_measures": (exploration.anova_all_measures, ref.ANOVA_ALL_MEASURES_SQL),
    "tukey_pairwise_means": (exploration.tukey_pairwise_means, ref.TUKEY_PAIRWISE_MEANS_SQL),
    "correlation_matrix": (exploration.correlation_matrix, ref.CORRELATION_MATRIX_SQL),
    "value_histogram": (exploration.value_histogram, ref.VALUE_HISTOGRAM_SQL),
    "density_curve": (exploration.density_curve, ref.DENSITY_CURVE_SQL),
    "box_statistics": (exploration.box_statistics, ref.BOX_STATISTICS_SQL),
    "box_outlier_rows": (exploration.box_outlier_rows, ref.BOX_OUTLIER_ROWS_SQL),
    "preview_rows": (exploration.preview_rows, ref.PREVIEW_ROWS_SQL),
    "clean_cohort_export": (exploration.clean_cohort_export, ref.CLEAN_COHORT_EXPORT_SQL),
    "exam_upsert": (ingest.exam_upsert, ref.EXAM_UPSERT_SQL),
    "exam_csv_load": (ingest.exam_csv_load, ref.EXAM_CSV_LOAD_SQL),
    "ingest_reject_summary": (ingest.ingest_reject_summary, ref.INGEST_REJECT_SUMMARY_SQL),
    "prediction_accuracy": (monitoring.prediction_accuracy, ref.PREDICTION_ACCURACY_SQL),
    "weighted_f1": (monitoring.weighted_f1, ref.WEIGHTED_F1_SQL),
    "weighted_precision": (monitoring.weighted_precision, ref.WEIGHTED_PRECISION_SQL),
    "weighted_recall": (monitoring.weighted_recall, ref.WEIGHTED_RECALL_SQL),
    "model_metric_comparison": (monitoring.model_metric_comparison, ref.MODEL_METRIC_COMPARISON_SQL),
    "per_class_metrics": (monitoring.per_class_metrics, ref.PER_CLASS_METRICS_SQL),
    "confusion_counts": (monitoring.confusion_counts, ref.CONFUSION_COUNTS_SQL),
    "monthly_model_accuracy": (monitoring.monthly_model_accuracy, ref.MONTHLY_MODEL_ACCURACY_SQL),
    "disease_roc_auc": (monitoring.disease_roc_auc, ref.DISEASE_ROC_AUC_SQL),
    "roc_curve_points": (monitoring.roc_curve_points, ref.ROC_CURVE_POINTS_SQL),
    "calibration_table": (monitoring.calibration_table, ref.CALIBRATION_TABLE_SQL),
    "model_agreement": (monitoring.model_agreement, ref.MODEL_AGREEMENT_SQL),
    "prediction_log_validation": (monitoring.prediction_log_validation, ref.PREDICTION_LOG_VALIDATION_SQL),
    "scaler_parameters": (modelling.scaler_parameters, ref.SCALER_PARAMETERS_SQL),
    "category_index": (modelling.category_index, ref.CATEGORY_INDEX_SQL),
    "unseen_category_rate": (modelling.unseen_category_rate, ref.UNSEEN_CATEGORY_RATE_SQL),
    "feature_slot_names": (modelling.feature_slot_names, ref.FEATURE_SLOT_NAMES_SQL),
    "feature_assembly": (modelling.feature_assembly, ref.FEATURE_ASSEMBLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_small(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
