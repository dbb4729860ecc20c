"""Each query against its reference SQL (run by DuckDB) on the small and odd tables."""

import pytest
from support import assert_same_rows, data_dir, duckdb_rows

from retailstar import jobs
from retailstar.plans import analytics, build, checks, deliveries, history, reports, star, traffic, warehouse

CASES = {
    "sales_enriched": star.SALES_ENRICHED_SQL,
    "traffic_enriched": star.TRAFFIC_ENRICHED_SQL,
    "table_row_counts": checks.TABLE_ROW_COUNTS_SQL,
    "sales_rollup": checks.SALES_ROLLUP_SQL,
    "traffic_snapshot": checks.TRAFFIC_SNAPSHOT_SQL,
    "customer_email_domains": reports.CUSTOMER_EMAIL_DOMAINS_SQL,
    "active_products": reports.ACTIVE_PRODUCTS_SQL,
    "active_promotions": reports.active_promotions_sql(jobs.AS_OF_PROMOTIONS),
    "stores_in_regions": reports.stores_in_regions_sql(jobs.REGIONS),
    "sales_kpis": reports.SALES_KPIS_SQL,
    "category_price_profile": reports.CATEGORY_PRICE_PROFILE_SQL,
    "top_categories": reports.TOP_CATEGORIES_SQL,
    "best_promo_type": reports.BEST_PROMO_TYPE_SQL,
    "customers_per_segment": reports.CUSTOMERS_PER_SEGMENT_SQL,
    "sales_detail": reports.SALES_DETAIL_SQL,
    "customers_without_purchases": reports.CUSTOMERS_WITHOUT_PURCHASES_SQL,
    "products_never_sold": reports.PRODUCTS_NEVER_SOLD_SQL,
    "entity_directory": reports.ENTITY_DIRECTORY_SQL,
    "store_sales_summary": reports.STORE_SALES_SUMMARY_SQL,
    "revenue_bands": reports.revenue_bands_sql(),
    "customers_by_email": reports.customers_by_email_sql(jobs.EMAIL_TEXT),
    "products_by_name": reports.products_by_name_sql(),
    "products_above_avg_price": reports.PRODUCTS_ABOVE_AVG_PRICE_SQL,
    "customers_above_avg_revenue": reports.CUSTOMERS_ABOVE_AVG_REVENUE_SQL,
    "customer_order_values": reports.CUSTOMER_ORDER_VALUES_SQL,
    "product_rank_in_category": reports.PRODUCT_RANK_IN_CATEGORY_SQL,
    "running_daily_revenue": reports.RUNNING_DAILY_REVENUE_SQL,
    "sale_diff_from_avg": reports.SALE_DIFF_FROM_AVG_SQL,
    "first_order_per_customer": reports.FIRST_ORDER_PER_CUSTOMER_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "biggest_discount_promo_type": reports.BIGGEST_DISCOUNT_PROMO_TYPE_SQL,
    "best_store_product_pair": reports.BEST_STORE_PRODUCT_PAIR_SQL,
    "monthly_revenue": reports.MONTHLY_REVENUE_SQL,
    "revenue_drop_days": reports.REVENUE_DROP_DAYS_SQL,
    "approx_top_products_by_units": analytics.APPROX_TOP_PRODUCTS_BY_UNITS_SQL,
    "frequently_bought_together": analytics.FREQUENTLY_BOUGHT_TOGETHER_SQL,
    "customer_rfm": analytics.CUSTOMER_RFM_SQL,
    "customer_revenue_concentration": analytics.CUSTOMER_REVENUE_CONCENTRATION_SQL,
    "repeat_purchase_rate_by_segment": analytics.REPEAT_PURCHASE_RATE_BY_SEGMENT_SQL,
    "cohort_retention_by_segment": analytics.COHORT_RETENTION_BY_SEGMENT_SQL,
    "inactive_customers_as_of": analytics.INACTIVE_CUSTOMERS_AS_OF_SQL,
    "daily_store_revenue_moving_average": analytics.DAILY_STORE_REVENUE_MOVING_AVERAGE_SQL,
    "month_over_month_category_growth": analytics.MONTH_OVER_MONTH_CATEGORY_GROWTH_SQL,
    "product_abc_classes": analytics.PRODUCT_ABC_CLASSES_SQL,
    "store_rank_in_region": analytics.STORE_RANK_IN_REGION_SQL,
    "sales_rollup_hierarchy": analytics.SALES_ROLLUP_HIERARCHY_SQL,
    "basket_size_by_channel": analytics.BASKET_SIZE_BY_CHANNEL_SQL,
    "promo_efficiency_compare": analytics.PROMO_EFFICIENCY_COMPARE_SQL,
    "promotion_window_violations": analytics.PROMOTION_WINDOW_VIOLATIONS_SQL,
    "promotion_lift": analytics.PROMOTION_LIFT_SQL,
    "customer_identity_resolution": analytics.CUSTOMER_IDENTITY_RESOLUTION_SQL,
    "category_channel_mix": analytics.CATEGORY_CHANNEL_MIX_SQL,
    "weekday_revenue_profile": analytics.WEEKDAY_REVENUE_PROFILE_SQL,
    "revenue_drop_alerts_by_store": analytics.REVENUE_DROP_ALERTS_BY_STORE_SQL,
    "traffic_daily_grain": traffic.TRAFFIC_DAILY_GRAIN_SQL,
    "traffic_counter_checks": traffic.TRAFFIC_COUNTER_CHECKS_SQL,
    "conversion_funnel_by_channel": traffic.CONVERSION_FUNNEL_BY_CHANNEL_SQL,
    "revenue_per_session": traffic.REVENUE_PER_SESSION_SQL,
    "late_arrival_report": traffic.LATE_ARRIVAL_REPORT_SQL,
    "online_orders_reconciliation": traffic.ONLINE_ORDERS_RECONCILIATION_SQL,
    "revenue_by_arrival_month": deliveries.REVENUE_BY_ARRIVAL_MONTH_SQL,
    "conform_sales": build.CONFORM_SALES_SQL,
    "dedupe_sales": build.DEDUPE_SALES_SQL,
    "quarantine_invalid_sales": build.QUARANTINE_INVALID_SALES_SQL,
    "audit_keys": build.AUDIT_KEYS_SQL,
    "assign_surrogate_keys": build.ASSIGN_SURROGATE_KEYS_SQL,
    "rebuild_star": build.REBUILD_STAR_SQL,
    "incremental_sales_load": build.INCREMENTAL_SALES_LOAD_SQL,
    "merge_customer_changes": history.MERGE_CUSTOMER_CHANGES_SQL,
    "merge_product_changes": history.MERGE_PRODUCT_CHANGES_SQL,
    "customer_segment_history": history.CUSTOMER_SEGMENT_HISTORY_SQL,
    "product_price_history": history.PRODUCT_PRICE_HISTORY_SQL,
    "revenue_by_segment_as_of_sale": history.REVENUE_BY_SEGMENT_AS_OF_SALE_SQL,
    "sale_price_vs_list_price": history.SALE_PRICE_VS_LIST_PRICE_SQL,
    "warehouse_performance_mart": warehouse.WAREHOUSE_PERFORMANCE_MART_SQL,
    "version_keyed_star": warehouse.VERSION_KEYED_STAR_SQL,
    "erase_deleted_customers": warehouse.ERASE_DELETED_CUSTOMERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert_same_rows(got, duckdb_rows(CASES[name], root))


def test_ordered_reports_come_in_order(spark):
    root = data_dir("sf0.001")
    for name, key in [("running_daily_revenue", 0), ("monthly_revenue", slice(0, 2)), ("revenue_drop_days", 0)]:
        keys = [r[key] if isinstance(key, int) else tuple(r[key]) for r in getattr(jobs, name)(spark, root).collect()]
        assert keys == sorted(keys)
    totals = [r[1] for r in jobs.store_sales_summary(spark, root).collect()]
    assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize("name", ["customer_segment_history", "incremental_sales_load", "merge_customer_changes", "revenue_drop_alerts_by_store"])
def test_a_second_run_leaves_the_same_table(spark, name):
    root = data_dir("odd")
    for _ in range(2):
        got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert_same_rows(got, duckdb_rows(CASES[name], root))
