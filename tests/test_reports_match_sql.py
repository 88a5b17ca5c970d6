"""Every report matches an independently written DuckDB query over the same tables."""

import pytest

from helpers import assert_same, data_root, duckdb_over
from ledgerlake.plans import analytics, gold, silver
from ledgerlake.plans import feed_quality as fq
from ledgerlake.plans import payments_marts as pm
from ledgerlake.plans import delivery, hr, privacy
from ledgerlake.plans import monitoring as mon
from ledgerlake.plans import incidents, medallion, quality_gate

CASES = [
    ("silver_transactions", silver.build_silver_transactions, silver.SILVER_TRANSACTIONS_SQL),
    ("stage_transactions", silver.build_stage_transactions, silver.STAGE_TRANSACTIONS_SQL),
    ("merchant_performance", gold.build_merchant_performance, gold.MERCHANT_PERFORMANCE_SQL),
    ("daily_summary", gold.build_daily_summary, gold.DAILY_SUMMARY_SQL),
    ("customer_ltv", gold.build_customer_ltv, gold.CUSTOMER_LTV_SQL),
    ("daily_merchant_metrics", analytics.build_daily_merchant_metrics, analytics.DAILY_MERCHANT_METRICS_SQL),
    ("compliance_summary", analytics.build_compliance_summary, analytics.COMPLIANCE_SUMMARY_SQL),
    ("failure_rate_by_method", analytics.build_failure_rate_by_method, analytics.FAILURE_RATE_BY_METHOD_SQL),
    ("metric_rollup", analytics.build_metric_rollup, analytics.METRIC_ROLLUP_SQL),
    ("top_merchants_by_revenue", analytics.build_top_merchants_by_revenue, analytics.TOP_MERCHANTS_BY_REVENUE_SQL),
    ("top_refund_rate_merchants", analytics.build_top_refund_rate_merchants, analytics.TOP_REFUND_RATE_MERCHANTS_SQL),
    ("high_value_customers", analytics.build_high_value_customers, analytics.HIGH_VALUE_CUSTOMERS_SQL),
    ("repeat_failure_customers", analytics.build_repeat_failure_customers, analytics.REPEAT_FAILURE_CUSTOMERS_SQL),
    ("churn_rfm", analytics.build_churn_rfm, analytics.CHURN_RFM_SQL),
    ("customer_segments", analytics.build_customer_segments, analytics.CUSTOMER_SEGMENTS_SQL),
    ("dormant_customers", analytics.build_dormant_customers, analytics.DORMANT_CUSTOMERS_SQL),
    ("average_amount_by_merchant", analytics.build_average_amount_by_merchant, analytics.AVERAGE_AMOUNT_BY_MERCHANT_SQL),
    ("gold_digest", analytics.build_gold_digest, analytics.GOLD_DIGEST_SQL),
    ("low_yield_merchants", analytics.build_low_yield_merchants, analytics.LOW_YIELD_MERCHANTS_SQL),
    ("merchant_risk", analytics.build_merchant_risk, analytics.MERCHANT_RISK_SQL),
    ("merchant_kpis", analytics.build_merchant_kpis, analytics.MERCHANT_KPIS_SQL),
    ("month_over_month_growth", analytics.build_month_over_month_growth, analytics.MONTH_OVER_MONTH_GROWTH_SQL),
    ("orphan_transactions", analytics.build_orphan_transactions, analytics.ORPHAN_TRANSACTIONS_SQL),
    ("relative_outliers", analytics.build_relative_outliers, analytics.RELATIVE_OUTLIERS_SQL),
    ("transactions_after_cutoff", analytics.build_transactions_after_cutoff, analytics.TRANSACTIONS_AFTER_CUTOFF_SQL),
    ("merchants_by_category", analytics.build_merchants_by_category, analytics.MERCHANTS_BY_CATEGORY_SQL),
    ("merchant_contract_breaches", analytics.build_merchant_contract_breaches,
     analytics.MERCHANT_CONTRACT_BREACHES_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_root(request.param)
    return root, duckdb_over(root)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, sql):
    root, con = scale
    assert_same(build(spark, root), con, sql)




FEED_CASES = [
    ("table_summary", fq.build_table_summary, fq.TABLE_SUMMARY_SQL),
    ("null_rates", fq.build_null_rates, fq.NULL_RATES_SQL),
    ("profile_columns", fq.build_profile_columns, fq.PROFILE_COLUMNS_SQL),
    ("top_values_per_column", fq.build_top_values_per_column, fq.TOP_VALUES_PER_COLUMN_SQL),
    ("status_value_counts", fq.build_status_value_counts, fq.STATUS_VALUE_COUNTS_SQL),
    ("anomaly_metrics", fq.build_anomaly_metrics, fq.ANOMALY_METRICS_SQL),
    ("format_census", fq.build_format_census, fq.FORMAT_CENSUS_SQL),
    ("canonicalize_merchant_names", fq.build_canonicalize_merchant_names, fq.CANONICALIZE_MERCHANT_NAMES_SQL),
    ("normalize_transactions", fq.build_normalize_transactions, fq.NORMALIZE_TRANSACTIONS_SQL),
    ("repair_feed_formats", fq.build_repair_feed_formats, fq.REPAIR_FEED_FORMATS_SQL),
    ("first_arrival_transactions", fq.build_first_arrival_transactions, fq.FIRST_ARRIVAL_TRANSACTIONS_SQL),
    ("triage_transactions", fq.build_triage_transactions, fq.TRIAGE_TRANSACTIONS_SQL),
    ("ledger_metrics", fq.build_ledger_metrics, fq.LEDGER_METRICS_SQL),
    ("ledger_remediation", fq.build_ledger_remediation, fq.LEDGER_REMEDIATION_SQL),
    ("remediation_impact", fq.build_remediation_impact, fq.REMEDIATION_IMPACT_SQL),
    ("rule_suite_results", fq.build_rule_suite_results, fq.RULE_SUITE_RESULTS_SQL),
    ("domain_violations", fq.build_domain_violations, fq.DOMAIN_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,build,sql", FEED_CASES, ids=[c[0] for c in FEED_CASES])
def test_feed_reports_match_sql(spark, scale, name, build, sql):
    root, con = scale
    assert_same(build(spark, root), con, sql)


MART_CASES = [
    ("fact_transactions_incremental", pm.build_fact_transactions_incremental, pm.FACT_TRANSACTIONS_INCREMENTAL_SQL),
    ("daily_gmv", pm.build_daily_gmv, pm.DAILY_GMV_SQL),
    ("merchant_tiers", pm.build_merchant_tiers, pm.MERCHANT_TIERS_SQL),
    ("dim_merchants", pm.build_dim_merchants, pm.DIM_MERCHANTS_SQL),
    ("daily_revenue_trend", pm.build_daily_revenue_trend, pm.DAILY_REVENUE_TREND_SQL),
    ("dim_customers", pm.build_dim_customers, pm.DIM_CUSTOMERS_SQL),
    ("payments_models_build", pm.build_payments_models, pm.PAYMENTS_MODELS_BUILD_SQL),
]


@pytest.mark.parametrize("name,build,sql", MART_CASES, ids=[c[0] for c in MART_CASES])
def test_marts_match_sql(spark, scale, name, build, sql):
    root, con = scale
    assert_same(build(spark, root), con, sql)


HR_DELIVERY_CASES = [
    ("payroll_ledger_incremental", hr.build_payroll_ledger_incremental, hr.PAYROLL_LEDGER_INCREMENTAL_SQL),
    ("dim_people", hr.build_dim_people, hr.DIM_PEOPLE_SQL),
    ("headcount", hr.build_headcount, hr.HEADCOUNT_SQL),
    ("hash_identifiers", hr.build_hash_identifiers, hr.HASH_IDENTIFIERS_SQL),
    ("latest_history_rows", hr.build_latest_history_rows, hr.LATEST_HISTORY_ROWS_SQL),
    ("hr_models_build", hr.build_hr_models, hr.HR_MODELS_BUILD_SQL),
    ("fact_deliveries_incremental", delivery.build_fact_deliveries_incremental, delivery.FACT_DELIVERIES_INCREMENTAL_SQL),
    ("user_behaviour", delivery.build_user_behaviour, delivery.USER_BEHAVIOUR_SQL),
    ("dim_users", delivery.build_dim_users, delivery.DIM_USERS_SQL),
    ("orders_above_customer_average", delivery.build_orders_above_customer_average,
     delivery.ORDERS_ABOVE_CUSTOMER_AVERAGE_SQL),
    ("numeric_correlations", delivery.build_numeric_correlations, delivery.NUMERIC_CORRELATIONS_SQL),
    ("upsert_food_orders", delivery.build_upsert_food_orders, delivery.UPSERT_FOOD_ORDERS_SQL),
    ("delivery_models_build", delivery.build_delivery_models, delivery.DELIVERY_MODELS_BUILD_SQL),
]


@pytest.mark.parametrize("name,build,sql", HR_DELIVERY_CASES, ids=[c[0] for c in HR_DELIVERY_CASES])
def test_hr_and_delivery_match_sql(spark, scale, name, build, sql):
    root, con = scale
    assert_same(build(spark, root), con, sql)


MONITOR_CASES = [(n, getattr(mon, "build_" + n), getattr(mon, n.upper() + "_SQL")) for n in (
    "value_set_drift", "distribution_drift_monitor", "compare_datasets", "sample_transactions",
    "settlement_reconciliation", "fee_analysis", "quality_scorecard", "slo_alerts", "insert_new_keys")] + [
    (n, getattr(privacy, "build_" + n), getattr(privacy, n.upper() + "_SQL"))
    for n in ("pii_scan_classify", "mask_personal_data", "pii_table_summary")] + [
    (n, getattr(mon, "build_" + n), getattr(mon, n.upper() + "_SQL"))
    for n in ("settlement_gateway_summary", "unmatched_settlements", "merchant_sla_breaches")] + [
    (n, getattr(incidents, "build_" + n), getattr(incidents, n.upper() + "_SQL"))
    for n in ("decision_report",)]


@pytest.mark.parametrize("name,build,sql", MONITOR_CASES, ids=[c[0] for c in MONITOR_CASES])
def test_monitoring_and_privacy_match_sql(spark, scale, name, build, sql):
    root, con = scale
    assert_same(build(spark, root), con, sql)


PIPELINE_CASES = [
    ("quality_gate_load", quality_gate.build_quality_gate_load, quality_gate.QUALITY_GATE_LOAD_SQL),
    ("daily_medallion_load", medallion.build_daily_medallion_load, medallion.DAILY_MEDALLION_LOAD_SQL),
]


@pytest.mark.parametrize("name,build,sql", PIPELINE_CASES, ids=[c[0] for c in PIPELINE_CASES])
def test_pipelines_match_sql(spark, scale, name, build, sql):
    root, con = scale
    assert_same(build(spark, root), con, sql)
