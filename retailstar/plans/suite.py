"""Run all thirty business reports over one star and write each to its own folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retailstar.plans import reports
from retailstar.plans.star import Star
from retailstar.sources.tables import materialize

# The thirty reports in their published order, with the arguments they run with.
REPORTS: list[tuple[str, Callable[[Star], DataFrame]]] = [
    ("customer_email_domains", reports.customer_email_domains),
    ("active_products", reports.active_products),
    ("active_promotions", lambda s: reports.active_promotions(s, "2025-06-15")),
    ("stores_in_regions", lambda s: reports.stores_in_regions(s, ("Lakeland", "Eastbay"))),
    ("first_calendar_days", lambda s: reports.first_calendar_days(s.spark)),
    ("sales_kpis", reports.sales_kpis),
    ("category_price_profile", reports.category_price_profile),
    ("top_categories", reports.top_categories),
    ("best_promo_type", reports.best_promo_type),
    ("customers_per_segment", reports.customers_per_segment),
    ("sales_detail", reports.sales_detail),
    ("customers_without_purchases", reports.customers_without_purchases),
    ("products_never_sold", reports.products_never_sold),
    ("entity_directory", reports.entity_directory),
    ("store_sales_summary", reports.store_sales_summary),
    ("revenue_bands", reports.revenue_bands),
    ("customers_by_email", lambda s: reports.customers_by_email(s, "example.org")),
    ("products_by_name", reports.products_by_name),
    ("products_above_avg_price", reports.products_above_avg_price),
    ("customers_above_avg_revenue", reports.customers_above_avg_revenue),
    ("customer_order_values", reports.customer_order_values),
    ("product_rank_in_category", reports.product_rank_in_category),
    ("running_daily_revenue", reports.running_daily_revenue),
    ("sale_diff_from_avg", reports.sale_diff_from_avg),
    ("first_order_per_customer", reports.first_order_per_customer),
    ("top_customers", reports.top_customers),
    ("biggest_discount_promo_type", reports.biggest_discount_promo_type),
    ("best_store_product_pair", reports.best_store_product_pair),
    ("monthly_revenue", reports.monthly_revenue),
    ("revenue_drop_days", reports.revenue_drop_days),
]


def run_report_suite(spark: SparkSession, star: Star, out: str) -> DataFrame:
    """Write every report below ``out`` (one folder each) and list what was written.

    The deduplicated sales are written once to the shared folder first, so
    the thirty reports scan one clean fact instead of each deduplicating the
    deliveries again.
    """
    shared = Star(spark=spark, dim_customer=star.dim_customer, dim_product=star.dim_product,
                  dim_store=star.dim_store, dim_promotion=star.dim_promotion,
                  sales=materialize(star.sales, "report_suite_sales"), sale_rows=star.sale_rows,
                  fact_web_traffic=star.fact_web_traffic)
    rows = []
    for name, report in REPORTS:
        path = f"{out.rstrip('/')}/{name}"
        report(shared).write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")
