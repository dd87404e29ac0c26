"""Each job against its expected-result SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cabflow.plans import expected_sql as sql
from cabflow.plans import jobs
from tests.compare import assert_same, duck

PAIRS = {
    "revenue_by_month_payment": sql.REVENUE_BY_MONTH_PAYMENT_SQL,
    "top_pickup_zones": sql.TOP_PICKUP_ZONES_SQL,
    "top_pickup_zone_names": sql.TOP_PICKUP_ZONE_NAMES_SQL,
    "tip_by_day_part": sql.TIP_BY_DAY_PART_SQL,
    "ticket_by_day_part": sql.TICKET_BY_DAY_PART_SQL,
    "payment_growth": sql.PAYMENT_GROWTH_SQL,
    "monthly_trip_kpis": sql.MONTHLY_TRIP_KPIS_SQL,
    "month_over_month_by_payment": sql.MONTH_OVER_MONTH_BY_PAYMENT_SQL,
    "surcharge_totals_by_month": sql.SURCHARGE_TOTALS_BY_MONTH_SQL,
    "flex_fare_share_by_month": sql.FLEX_FARE_SHARE_BY_MONTH_SQL,
    "borough_flows": sql.BOROUGH_FLOWS_SQL,
    "airport_trips_by_month": sql.AIRPORT_TRIPS_BY_MONTH_SQL,
    "demand_by_weekday_hour": sql.DEMAND_BY_WEEKDAY_HOUR_SQL,
    "rush_hour_share_by_vendor": sql.RUSH_HOUR_SHARE_BY_VENDOR_SQL,
    "rate_code_mix_by_month": sql.RATE_CODE_MIX_BY_MONTH_SQL,
    "tip_rate_by_borough_payment": sql.TIP_RATE_BY_BOROUGH_PAYMENT_SQL,
    "overnight_trips_by_month": sql.OVERNIGHT_TRIPS_BY_MONTH_SQL,
    "speed_by_zone_hour": sql.SPEED_BY_ZONE_HOUR_SQL,
    "top_revenue_zones_per_borough": sql.TOP_REVENUE_ZONES_PER_BOROUGH_SQL,
    "request_source_mix": sql.REQUEST_SOURCE_MIX_SQL,
    "build_quality_summary": sql.QUALITY_SUMMARY_SQL,
    "quality_totals": sql.QUALITY_TOTALS_SQL,
    "load_summary": sql.LOAD_SUMMARY_SQL,
    "null_profile": sql.NULL_PROFILE_SQL,
    "null_profile_by_payment": sql.NULL_PROFILE_BY_PAYMENT_SQL,
    "tail_profile_exact": sql.TAIL_PROFILE_EXACT_SQL,
    "condition_profile": sql.CONDITION_PROFILE_SQL,
    "key_cardinality": sql.KEY_CARDINALITY_SQL,
    "match_reversals": sql.MATCH_REVERSALS_SQL,
    "reversal_summary_by_month": sql.REVERSAL_SUMMARY_BY_MONTH_SQL,
    "rejection_rate_by_file_vendor": sql.REJECTION_RATE_BY_FILE_VENDOR_SQL,
    "late_record_profile": sql.LATE_RECORD_PROFILE_SQL,
    "duplicate_rate_by_file": sql.DUPLICATE_RATE_BY_FILE_SQL,
    "cross_file_duplicates": sql.CROSS_FILE_DUPLICATES_SQL,
    "check_silver_not_null": sql.CHECK_SILVER_NOT_NULL_SQL,
    "check_unique_keys": sql.CHECK_UNIQUE_KEYS_SQL,
    "check_accepted_values": sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_fact_relationships": sql.CHECK_FACT_RELATIONSHIPS_SQL,
    "check_fact_business_rules": sql.CHECK_FACT_BUSINESS_RULES_SQL,
    "reconcile_classification": sql.RECONCILE_CLASSIFICATION_SQL,
    "reconcile_fact_silver": sql.RECONCILE_FACT_SILVER_SQL,
    "table_counts": sql.TABLE_COUNTS_SQL,
    "apply_file_reloads": sql.APPLY_FILE_RELOADS_SQL,
    "reconcile_raw_bronze": sql.RECONCILE_RAW_BRONZE_SQL,
    "reload_change_report": sql.RELOAD_CHANGE_REPORT_SQL,
    "discover_landing_files": sql.DISCOVER_LANDING_FILES_SQL,
    "plan_monthly_loads": sql.PLAN_MONTHLY_LOADS_SQL,
    "build_zone_dimension": sql.BUILD_ZONE_DIMENSION_SQL,
    "build_vendor_dimension": sql.BUILD_VENDOR_DIMENSION_SQL,
    "build_rate_code_dimension": sql.BUILD_RATE_CODE_DIMENSION_SQL,
    "build_payment_type_dimension": sql.BUILD_PAYMENT_TYPE_DIMENSION_SQL,
    "build_date_dimension": sql.BUILD_DATE_DIMENSION_SQL,
    "build_time_dimension": sql.BUILD_TIME_DIMENSION_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_expected_sql(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duck(small_dir), PAIRS[name])


@pytest.mark.parametrize("name", ["revenue_by_month_payment", "build_quality_summary", "cross_file_duplicates",
                                  "reload_change_report", "check_silver_not_null", "monthly_trip_kpis"])
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), PAIRS[name])


def test_audit_and_fact_columns_match_expected_sql(spark, small_dir):
    """The audit and the fact, compared on every column but the hash text."""
    con = duck(small_dir)
    audit = jobs.build_silver_audit(spark, small_dir)
    cols = [c for c in audit.columns if c != "trip_id"]
    assert_same(audit, con, "WITH " + sql.AUDIT_CTE + " SELECT * FROM audit", cols)
    fact = jobs.build_trip_fact(spark, small_dir)
    cols = [c for c in fact.columns if c != "trip_key"]
    assert_same(fact, con, "WITH " + sql.STAR_CTE + " SELECT * FROM fact", cols)
