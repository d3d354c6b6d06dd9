"""The named batch jobs of the library, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from admitlens.plans import (
    aid_factors,
    aid_model,
    chart_series,
    cleaning,
    cohorts,
    count_files,
    dashboard,
    fleet_load,
    forecast,
    heatmaps,
    host_usage,
    occupancy,
    patient_counts,
    patients,
    stay_curve,
    telemetry,
)

BATCH_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "admissions_load_prepare": dashboard.admissions_load_prepare_job,
    "admission_record_count": dashboard.admission_record_count_job,
    "regional_distribution": dashboard.regional_distribution_job,
    "condition_intensity": dashboard.condition_intensity_job,
    "emergency_risk_by_region": dashboard.emergency_risk_by_region_job,
    "temporal_analysis": dashboard.temporal_analysis_job,
    "hospital_volume_top15": dashboard.hospital_volume_top15_job,
    "avg_billing_by_insurance": dashboard.avg_billing_by_insurance_job,
    "billing_currency_labels": dashboard.billing_currency_labels_job,
    "admissions_analysis_bundle": dashboard.admissions_analysis_bundle_job,
    "analysis_preview": dashboard.analysis_preview_job,
    "export_admissions": dashboard.export_admissions_job,
    "length_of_stay_by_condition": dashboard.length_of_stay_by_condition_job,
    "clean_admissions": cleaning.clean_admissions_job,
    "hospital_occupancy": occupancy.hospital_occupancy_job,
    "hourly_host_usage": host_usage.hourly_host_usage_job,
    "export_file_dashboard": dashboard.export_file_dashboard_job,
    "count_file_dashboard": aid_model.count_file_dashboard_job,
    "pending_aid_predictions": aid_model.pending_aid_predictions_job,
    "patients_per_cohort": patients.patients_per_cohort_job,
    "readmissions_by_hospital": patients.readmissions_by_hospital_job,
    "patient_count_files": patient_counts.patient_count_files_job,
    "stay_curve_by_condition": stay_curve.stay_curve_by_condition_job,
    "aid_decision_factors": aid_factors.aid_decision_factors_job,
    "admissions_forecast": forecast.admissions_forecast_job,
    "fleet_load_timeline": fleet_load.fleet_load_timeline_job,
    "host_load_shifts": fleet_load.host_load_shifts_job,
    "history_chart_series": chart_series.history_chart_series_job,
    "region_area_matrix": heatmaps.region_area_matrix_job,
    "condition_region_matrix": heatmaps.condition_region_matrix_job,
    "risk_region_matrix": heatmaps.risk_region_matrix_job,
    "month_year_matrix": heatmaps.month_year_matrix_job,
    "admission_heatmaps": heatmaps.admission_heatmaps_job,
    "cohort_counts": cohorts.cohort_counts_job,
    "cohort_report": cohorts.cohort_report_job,
    "cohort_count_export": cohorts.cohort_count_export_job,
    "raw_record_fields": count_files.raw_record_fields_job,
    "raw_cohort_count_job": count_files.raw_cohort_count_job,
    "merge_cohort_counts": count_files.merge_cohort_counts_job,
    "decoded_cohort_counts": count_files.decoded_cohort_counts_job,
    "count_file_cohort_ranking": count_files.count_file_cohort_ranking_job,
    "top_region_totals": count_files.top_region_totals_job,
    "keyed_train_test_split": count_files.keyed_train_test_split_job,
    "noisy_aid_labels": count_files.noisy_aid_labels_job,
    "cohort_prediction_table": count_files.cohort_prediction_table_job,
    "raw_export_cohort_ranking": count_files.raw_export_cohort_ranking_job,
    "category_index": aid_model.category_index_job,
    "cohort_feature_table": aid_model.cohort_feature_table_job,
    "binary_metrics": aid_model.binary_metrics_job,
    "classification_report": aid_model.classification_report_job,
    "confusion_matrix": aid_model.confusion_matrix_job,
    "train_aid_forest": aid_model.train_aid_forest_job,
    "predict_cohort_aid": aid_model.predict_cohort_aid_job,
    "aid_model_report": aid_model.aid_model_report_job,
    "admission_cohort_aid_model": aid_model.admission_cohort_aid_model_job,
    "admission_aid_model": aid_model.admission_aid_model_job,
    "normalized_samples": telemetry.normalized_samples_job,
    "retained_latest_samples": telemetry.retained_latest_samples_job,
    "gauge_summary": telemetry.gauge_summary_job,
    "counter_deltas": telemetry.counter_deltas_job,
    "performance_report": telemetry.performance_report_job,
    "metric_series": telemetry.metric_series_job,
    "cpu_histogram": telemetry.cpu_histogram_job,
    "minmax_intensity": telemetry.minmax_intensity_job,
    "box_stats": telemetry.box_stats_job,
    "approx_box_stats": telemetry.approx_box_stats_job,
    "kpi_table": telemetry.kpi_table_job,
    "performance_dashboard_data": telemetry.performance_dashboard_data_job,
    "aligned_metrics": telemetry.aligned_metrics_job,
    "point_performance_report": telemetry.point_performance_report_job,
}
