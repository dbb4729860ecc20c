"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler calls (``python -m retailstar JOB
FOLDER`` runs one from the command line). Jobs that write tables write them below the
cluster's shared folder (``spark.checkpoint.dir``): loads, merges, histories and
alerts in a lasting one that the next run continues from, others in a fresh one.
Parameters of the reports are set to values that exercise them on the raw
tables; the report functions themselves keep their original defaults.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import model
from retailstar.plans import analytics, build, checks, deliveries, history, models, recommend, reports, suite, traffic, warehouse
from retailstar.plans.star import Star, sales_enriched as _sales_enriched, traffic_enriched as _traffic_enriched
from retailstar.session import run_dir, shared_dir
from retailstar.sources.raw import RawTables
from retailstar.sources.tables import TableStore

#: Catalog database of the built star.
WAREHOUSE = "retail_star"
AS_OF_PROMOTIONS = "2025-06-15"
AS_OF_END = "2025-12-31"
REGIONS = ("Lakeland", "Eastbay")
EMAIL_TEXT = "example.org"


def _star(spark: SparkSession, root: str) -> Star:
    return Star.from_raw(spark, root)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, run_dir(spark, name))


def _lasting_store(spark: SparkSession, name: str, root: str) -> TableStore:
    """Tables that a job keeps from run to run: one folder for each folder of raw tables."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_dir(spark)}/{name}/{source}")


# Views and checks ---------------------------------------------------------

def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _sales_enriched(_star(spark, root))


def traffic_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _traffic_enriched(_star(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return checks.table_row_counts(_star(spark, root))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    return checks.sales_rollup(_star(spark, root))


def traffic_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return checks.traffic_snapshot(_star(spark, root))


# The thirty reports --------------------------------------------------------

def customer_email_domains(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_email_domains(_star(spark, root))


def active_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_products(_star(spark, root))


def active_promotions(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_promotions(_star(spark, root), AS_OF_PROMOTIONS)


def stores_in_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.stores_in_regions(_star(spark, root), REGIONS)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_kpis(_star(spark, root))


def category_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_price_profile(_star(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories(_star(spark, root))


def best_promo_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_promo_type(_star(spark, root))


def customers_per_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_per_segment(_star(spark, root))


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_detail(_star(spark, root))


def customers_without_purchases(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_without_purchases(_star(spark, root))


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_never_sold(_star(spark, root))


def entity_directory(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_directory(_star(spark, root))


def store_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_sales_summary(_star(spark, root))


def revenue_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_bands(_star(spark, root))


def customers_by_email(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_by_email(_star(spark, root), EMAIL_TEXT)


def products_by_name(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_by_name(_star(spark, root))


def products_above_avg_price(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_above_avg_price(_star(spark, root))


def customers_above_avg_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_above_avg_revenue(_star(spark, root))


def customer_order_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_values(_star(spark, root))


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_rank_in_category(_star(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.running_daily_revenue(_star(spark, root))


def sale_diff_from_avg(spark: SparkSession, root: str) -> DataFrame:
    return reports.sale_diff_from_avg(_star(spark, root))


def first_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_order_per_customer(_star(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(_star(spark, root))


def biggest_discount_promo_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.biggest_discount_promo_type(_star(spark, root))


def best_store_product_pair(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_store_product_pair(_star(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_star(spark, root))


def revenue_drop_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_drop_days(_star(spark, root))


# Analytics -----------------------------------------------------------------

def approx_unique_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_unique_customers_by_store_month(_star(spark, root))


def approx_order_value_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_order_value_quantiles_by_category(_star(spark, root))


def approx_top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_products_by_units(_star(spark, root))


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analytics.frequently_bought_together(_star(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_rfm(_star(spark, root), AS_OF_END)


def customer_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_revenue_concentration(_star(spark, root))


def repeat_purchase_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_rate_by_segment(_star(spark, root))


def cohort_retention_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention_by_segment(_star(spark, root))


def inactive_customers_as_of(spark: SparkSession, root: str) -> DataFrame:
    return analytics.inactive_customers_as_of(_star(spark, root), AS_OF_END, 90)


def daily_store_revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_store_revenue_moving_average(_star(spark, root))


def month_over_month_category_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.month_over_month_category_growth(_star(spark, root))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_abc_classes(_star(spark, root))


def store_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    return analytics.store_rank_in_region(_star(spark, root))


def sales_rollup_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sales_rollup_hierarchy(_star(spark, root))


def basket_size_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basket_size_by_channel(_star(spark, root))


def promo_efficiency_compare(spark: SparkSession, root: str) -> DataFrame:
    return analytics.promo_efficiency_compare(_star(spark, root))


def promotion_window_violations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.promotion_window_violations(_star(spark, root))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.promotion_lift(_star(spark, root))


def revenue_drop_alerts_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled alerting, run once per day with sales over the whole calendar."""
    return history.run_daily_alerts(spark, _star(spark, root), _lasting_store(spark, "revenue_drop_alerts", root))


# Traffic -------------------------------------------------------------------

def traffic_daily_grain(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_daily_grain(RawTables(spark, root).fact_web_traffic.drop("loaded_at"))


def traffic_counter_checks(spark: SparkSession, root: str) -> DataFrame:
    return traffic.write_traffic_quarantine(RawTables(spark, root).fact_web_traffic,
                                            _store(spark, "traffic_counter_checks"))


def conversion_funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return traffic.conversion_funnel_by_channel(_star(spark, root))


def revenue_per_session(spark: SparkSession, root: str) -> DataFrame:
    return traffic.revenue_per_session(_star(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return traffic.late_arrival_report(spark, RawTables(spark, root).fact_sales)


# Table operations ----------------------------------------------------------

def conform_sales(spark: SparkSession, root: str) -> DataFrame:
    return build.conform_sales(RawTables(spark, root).fact_sales)


def dedupe_sales(spark: SparkSession, root: str) -> DataFrame:
    return build.dedupe_sales(RawTables(spark, root).fact_sales)


def quarantine_invalid_sales(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return build.quarantine_sales(spark, raw.fact_sales, Star.from_raw(spark, root),
                                  _store(spark, "quarantine_invalid_sales"))


def audit_keys(spark: SparkSession, root: str) -> DataFrame:
    return build.write_audit(spark, RawTables(spark, root), _store(spark, "audit_keys"))


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return deliveries.write_profile({name: raw.table(name) for name in model.RAW_SCHEMAS}, _store(spark, "profile_raw_tables"))


def revenue_by_arrival_month(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.revenue_by_arrival_month(_star(spark, root), RawTables(spark, root).fact_sales)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return build.customer_surrogate_keys(RawTables(spark, root).dim_customer)


def rebuild_star(spark: SparkSession, root: str) -> DataFrame:
    return build.rebuild_star(spark, RawTables(spark, root), _store(spark, "rebuild_star"), WAREHOUSE)


def warehouse_performance_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star with its views, then derive daily sales and web figures from it alone."""
    store = _store(spark, "warehouse_performance_mart")
    build.rebuild_star(spark, RawTables(spark, root), store, WAREHOUSE)
    return warehouse.warehouse_performance_mart(spark, store, WAREHOUSE)


def incremental_sales_load(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Load the deliveries in ``runs`` arrival-time slices, as a daily schedule would."""
    delivered = RawTables(spark, root).fact_sales
    bounds = delivered.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds["lo"] is None:
        cutoffs = ["1970-01-01 00:00:00"]
    else:
        step = (bounds["hi"] - bounds["lo"]) / runs
        cutoffs = [str(bounds["lo"] + step * i) for i in range(1, runs)] + [str(bounds["hi"])]
    return build.incremental_load_until_done(delivered, _lasting_store(spark, "incremental_sales_load", root), cutoffs)


# Dimension changes and history ---------------------------------------------

def merge_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return history.merge_into_table(_lasting_store(spark, "merge_customer_changes", root), "dim_customer", raw.dim_customer,
                                    raw.customer_changes, history.merge_customer_changes, model.DIM_CUSTOMER)


def merge_product_changes(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return history.merge_into_table(_lasting_store(spark, "merge_product_changes", root), "dim_product", raw.dim_product,
                                    raw.product_changes, history.merge_product_changes, model.DIM_PRODUCT)


def _history_in_two_runs(spark: SparkSession, root: str, name: str, dim: DataFrame, changes: DataFrame, id_col: str,
                         key_col: str, attrs: list[str], columns: list[str]) -> DataFrame:
    """Build the history from the older half of the feed, then extend it with the newer half."""
    store = _lasting_store(spark, name, root)
    split = changes.select(F.percentile_approx(F.unix_micros(F.col("changed_at").cast("timestamp")), 0.5)).first()[0]
    if split is None:
        return history.history_table(store, name, dim, changes, id_col, key_col, attrs, columns)
    at = F.timestamp_micros(F.lit(split)).cast("timestamp_ntz")
    history.history_table(store, name, dim, changes.where(F.col("changed_at") <= at), id_col, key_col, attrs, columns)
    return history.history_table(store, name, dim, changes.where(F.col("changed_at") > at), id_col, key_col, attrs,
                                 columns)


def customer_segment_history(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _history_in_two_runs(spark, root, "customer_segment_history", raw.dim_customer, raw.customer_changes,
                                "customer_id", "customer_key", history.CUSTOMER_ATTRS,
                                history.CUSTOMER_HISTORY_COLUMNS)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _history_in_two_runs(spark, root, "product_price_history", raw.dim_product, raw.product_changes,
                                "product_id", "product_key", history.PRICE_ATTRS, history.PRICE_HISTORY_COLUMNS)


def revenue_by_segment_as_of_sale(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    hist = history.customer_segment_history(raw.dim_customer, raw.customer_changes)
    return history.revenue_by_segment_as_of_sale(_star(spark, root), hist)


def sale_price_vs_list_price(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    hist = history.product_price_history(raw.dim_product, raw.product_changes)
    return history.sale_price_vs_list_price(_star(spark, root), hist)


def version_keyed_star(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.version_keyed_star(spark, RawTables(spark, root), _store(spark, "version_keyed_star"))


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return warehouse.erase_deleted_customers(raw.dim_customer, raw.customer_changes, raw.fact_sales,
                                             _store(spark, "erase_deleted_customers"))


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_identity_resolution(RawTables(spark, root).dim_customer)


# Models and the report suite -------------------------------------------------

def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_revenue_forecast(_star(spark, root))


def rfm_customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.rfm_customer_clusters(_star(spark, root), as_of=AS_OF_END)


def repurchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    return models.repurchase_propensity(_star(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_products(_star(spark, root))


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    return suite.run_report_suite(spark, _star(spark, root), run_dir(spark, "report_suite"))


# Channel mix and weekday profile -------------------------------------------------

def category_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_channel_mix(_star(spark, root))


def weekday_revenue_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekday_revenue_profile(_star(spark, root))


def online_orders_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return traffic.online_orders_reconciliation(_star(spark, root))
