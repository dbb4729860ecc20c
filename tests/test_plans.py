"""Plan shape: no Python in the reports, pruned scans, no single-task window over sale lines."""

from support import data_dir

from retailstar import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_evaluation(spark):
    root = data_dir("sf0.001")
    for name in ["top_categories", "customer_order_values", "product_rank_in_category", "customer_rfm",
                 "frequently_bought_together", "promotion_lift", "sales_rollup_hierarchy"]:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_flagship_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.top_categories(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "fact_sales" in line and "ReadSchema" in line]
    assert scan and "order_id" not in scan[0] and "customer_key" not in scan[0]


def test_single_partition_exchanges_only_carry_aggregates(spark):
    """Rows gathered into one task are always aggregate outputs (one row per
    partition or a partial global aggregate), never sale or customer rows."""
    root = data_dir("sf0.001")
    for name in ["customer_order_values", "first_order_per_customer", "product_rank_in_category",
                 "product_abc_classes", "customer_revenue_concentration", "assign_surrogate_keys",
                 "customer_rfm"]:
        df = getattr(jobs, name)(spark, root)
        df.collect()
        lines = _plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "Aggregate" in lines[i + 1], (name, lines[i + 1])


def test_customer_scores_are_merged_and_not_sent_to_every_task(spark):
    """A table with a row per customer grows with the shop, so no task may hold all of it."""
    assert _plan(jobs.customer_rfm(spark, data_dir("sf0.001"))).count("SortMergeJoin") == 3
