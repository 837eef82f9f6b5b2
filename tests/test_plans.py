"""Physical plans: no Python in the hot path, joins and pushdown as intended."""

from __future__ import annotations

import pytest

from konbini.plans import analytics, reports
from konbini.sources import read_pos_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_have_no_python_nodes(spark, data_dir, name):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.001")
    report = reports.REPORTS[name]
    source = lines if report.source == "lines" else reports.REPORTS[report.source].compute(lines)
    plan = _plan(report.compute(source))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_baskets_use_a_semi_join(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.alcohol_basket_lines(lines))
    assert "LeftSemi" in plan


def test_category_filter_reaches_the_scan(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.condom_units_by_sex(lines))
    assert "PushedFilters: [IsNotNull(category_name), EqualTo(category_name," in plan
    assert "ReadSchema: struct<buyer_sex:string,quantity:bigint,category_name:string>" in plan


def test_exclusion_lands_below_the_join(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.001")
    plan = reports.items_bought_with_alcohol(reports.alcohol_basket_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftSemi")
    assert "NOT" in plan[join_at:]


def test_distinct_counts_avoid_expand(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.001")
    for df in (analytics.store_daily_sales(lines), analytics.alcohol_receipt_share_by_hour(lines), analytics.pos_lines_quality_profile(lines)):
        assert "Expand" not in _plan(df)


def test_loaded_key_check_prunes_to_the_delivery(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from konbini.plans import ingest
    from konbini.sources import read_pos_drops

    drops = read_pos_drops(spark, f"{data_dir}/sf0.001")
    ingest.ingest_drops(spark, drops, f"{scratch}/curated", f"{scratch}/quarantine", f"{scratch}/staging")
    one_file = drops.filter(F.col("drop_file") == drops.select(F.min("drop_file")).first()[0])
    loaded = ingest.loaded_keys_of(ingest.read_partitioned(spark, f"{scratch}/curated", ingest.CURATED_SCHEMA), one_file)
    plan = _plan(loaded)
    month = one_file.select(F.min("drop_file")).first()[0].split("/")[1][:7]
    assert "PartitionFilters: [isnotnull(drop_month#" in plan and f" = {month})]" in plan


def test_loaded_files_of_a_month_cover_separate_ranges(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from konbini.plans import ingest
    from konbini.sources import read_pos_drops

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        checked = ingest.checked_deliveries(read_pos_drops(spark, f"{data_dir}/sf0.001")).select("drop_file", "line_no", "line")
        ingest.write_by_month(checked, f"{scratch}/lines")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = F.struct("drop_file", "line_no")
    written = spark.read.parquet(f"{scratch}/lines").groupBy("drop_month", F.input_file_name()).agg(F.min(key), F.max(key))
    ranges = sorted((r[0], tuple(r[2]), tuple(r[3])) for r in written.collect())
    assert len(ranges) > len({month for month, _, _ in ranges})
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(ranges, ranges[1:]))


ANALYTICS = [
    "units_by_category",
    "category_monthly_units_revenue",
    "category_units_by_hour",
    "category_units_by_location_code",
    "category_units_by_sex_age",
    "top_items_by_category",
    "money_measure_gap_by_category",
    "discount_depth_by_store_month",
    "avg_payment_by_location_code",
    "avg_payment_by_sex_age",
    "store_daily_sales",
    "store_hour_traffic",
    "new_item_first_weeks",
    "repeat_item_share_by_category",
    "alcohol_receipt_share_by_hour",
    "hourly_category_mix",
    "basket_size_distribution",
    "duplicate_lines_by_location",
    "pos_lines_quality_profile",
    "receipt_consistency_check",
    "items_bought_with_category",
    "approx_receipts_by_category",
    "approx_receipt_total_quantiles_by_sex",
]


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_have_no_python_nodes(spark, data_dir, name):
    plan = _plan(getattr(analytics, name)(read_pos_lines(spark, f"{data_dir}/sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
