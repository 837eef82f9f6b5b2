"""Sales analytics over all categories at once, and receipt-level views.

Where the single-category reports answer one question per run, these
group by category (or by receipt) in one pass over the lines. The exact
measures are algebraic aggregates (count, sum, min, max) and the
approximate ones mergeable sketches (HyperLogLog++, quantile summaries), so
Spark combines them map-side before the shuffle and a hot store or receipt
never reaches one task as raw rows. Distinct counts are written as two
grouped aggregates (first by the distinct key, then by the report key)
instead of ``countDistinct``, which keeps each stage a plain hash
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.operators import (
    average_payment,
    calendar_date,
    in_category,
    keyword_match,
    line_digest,
    lines_of_receipts_with,
    location_code,
    period_key,
    receipts,
)
from konbini.schema import ALCOHOL_KEYWORDS, NEW_ITEM, POS_COLUMNS, RICE_BALL
from konbini.sources import fresh_folder, read_pos_lines, save_table

def _revenue() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


def _sum(c) -> F.Column:
    return F.sum(c).cast("bigint")


def units_by_category(lines: DataFrame) -> DataFrame:
    """Lines, units, revenue (list price) and amount (charged) per category."""
    return lines.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("quantity").alias("units"),
        _sum(_revenue()).alias("revenue"),
        _sum("line_total").alias("amount"),
    )


def category_monthly_units_revenue(lines: DataFrame) -> DataFrame:
    """Units and revenue per category and unpadded year-month key."""
    return lines.groupBy("category_name", period_key("month").alias("year_month")).agg(
        _sum("quantity").alias("units"), _sum(_revenue()).alias("revenue")
    )


def category_units_by_hour(lines: DataFrame) -> DataFrame:
    """Units per category and verbatim hour of day."""
    return lines.groupBy("category_name", "sale_hour").agg(_sum("quantity").alias("units"))


def category_units_by_location_code(lines: DataFrame) -> DataFrame:
    """Units per category and store location code."""
    return lines.groupBy("category_name", location_code().alias("location_code")).agg(_sum("quantity").alias("units"))


def category_units_by_sex_age(lines: DataFrame) -> DataFrame:
    """Units and revenue per category, buyer sex and age band of each line."""
    return lines.groupBy("category_name", "buyer_sex", "buyer_age").agg(
        _sum("quantity").alias("units"), _sum(_revenue()).alias("revenue")
    )


def top_items_by_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units in each category (ties broken
    by name bytes). The window runs on the per-product sums, one row per
    (category, product), and Spark limits each window group to ``k`` rows
    before the final sort."""
    per_item = lines.groupBy("category_name", "item_name").agg(_sum("quantity").alias("units"))
    order = Window.partitionBy("category_name").orderBy(F.col("units").desc(), F.col("item_name").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("category_name", "rank", "item_name", "units")


def item_abc_classes(lines: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every product in class A, B or C by its part in total revenue.

    Products are ranked by revenue, then by category and name. A product is in
    class A if those before it bring less than ``a_percent`` of all revenue,
    in B below ``b_percent``, else in C. The ranking runs on one row per
    product, so its size is that of the catalogue.
    """
    products = lines.groupBy("item_name", "category_name").agg(_sum(_revenue()).alias("revenue"))
    order = Window.orderBy(F.col("revenue").desc(), "category_name", "item_name")
    ranked = products.withColumns({
        "rank": F.row_number().over(order).cast("bigint"),
        "cumulative_revenue": F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_total": F.sum("revenue").over(Window.partitionBy()),
    })
    before = (F.col("cumulative_revenue") - F.col("revenue")).cast("decimal(20,0)") * 100
    total = F.col("_total").cast("decimal(20,0)")
    abc = F.when(before < total * a_percent, "A").when(before < total * b_percent, "B").otherwise("C")
    return ranked.withColumn("class", abc).drop("_total")


def money_measure_gap_by_category(lines: DataFrame) -> DataFrame:
    """How far charged amounts fall short of quantity x unit price, per category."""
    list_amount = _revenue()
    grouped = lines.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("line_total").eqNullSafe(list_amount), 1)).alias("differing_lines"),
        _sum(list_amount).alias("revenue"),
        _sum("line_total").alias("amount"),
    )
    return grouped.select(
        "category_name", "lines", "differing_lines", "revenue", "amount", (F.col("revenue") - F.col("amount")).alias("gap")
    )


def discount_depth_by_store_month(lines: DataFrame) -> DataFrame:
    """Per store location and unpadded year-month: lines, lines charged below
    list price (quantity x unit price), list and charged amounts, and the
    depth 1 - charged / list (NULL when the list amount is 0)."""
    list_amount = _revenue()
    grouped = lines.groupBy("location", period_key("month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_total") < list_amount, 1)).alias("discounted_lines"),
        _sum(list_amount).alias("list_amount"),
        _sum("line_total").alias("charged_amount"),
    )
    depth = F.when(F.col("list_amount") != 0, F.lit(1.0) - F.col("charged_amount") / F.col("list_amount"))
    return grouped.withColumn("depth", depth)


def avg_payment_by_location_code(lines: DataFrame) -> DataFrame:
    """Receipt count and mean receipt total per location code of the
    receipt (its greatest location name)."""
    per_receipt = receipts(lines, "receipt_id", ["location"], "line_total")
    coded = per_receipt.withColumn("location_code", location_code())
    return average_payment(coded, ["location_code"], with_count=True)


def avg_payment_by_sex_age(lines: DataFrame) -> DataFrame:
    """Receipt count and mean receipt total per buyer sex and age band."""
    per_receipt = receipts(lines, "receipt_id", ["buyer_sex", "buyer_age"], "line_total")
    return average_payment(per_receipt, ["buyer_sex", "buyer_age"], with_count=True)


def store_daily_sales(lines: DataFrame) -> DataFrame:
    """Receipts, lines and stored amount per store location and sale date."""
    keys = ["location", "sale_date"]
    dated = lines.withColumn("sale_date", period_key("date"))
    per_receipt = dated.groupBy(*keys, "receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum("line_total").alias("amount")
    )
    return per_receipt.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("receipts"), _sum("lines").alias("lines"), _sum("amount").alias("amount")
    )


def store_hour_traffic(lines: DataFrame) -> DataFrame:
    """Per store location, weekday flag and hour of day: receipts, lines,
    units and stored amount, for staffing. A receipt counts in every
    (location, weekday, hour) its lines carry."""
    keys = ["location", "weekday_flag", "sale_hour"]
    per_receipt = lines.groupBy(*keys, "receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum("quantity").alias("units"), _sum("line_total").alias("amount")
    )
    return per_receipt.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("receipts"),
        _sum("lines").alias("lines"),
        _sum("units").alias("units"),
        _sum("amount").alias("amount"),
    )


def alcohol_receipt_share_by_hour(lines: DataFrame, keywords=ALCOHOL_KEYWORDS) -> DataFrame:
    """Per hour of day: receipts, receipts holding alcohol, and their share."""
    is_alcohol = F.coalesce(keyword_match("category_name", keywords), F.lit(False)).cast("int")
    per_receipt = lines.groupBy("sale_hour", "receipt_id").agg(F.max(is_alcohol).alias("alcohol"))
    per_hour = per_receipt.groupBy("sale_hour").agg(
        F.count(F.lit(1)).alias("receipts"), _sum("alcohol").alias("alcohol_receipts")
    )
    return per_hour.withColumn("share", F.col("alcohol_receipts") / F.col("receipts"))


def hourly_category_mix(lines: DataFrame) -> DataFrame:
    """Per hour of day and category: receipts of that hour holding the
    category, all receipts of that hour, and the share. Hours are verbatim
    ('7' and '07' differ); a receipt counts in each hour its lines carry."""
    per_receipt = lines.groupBy("sale_hour", "category_name", "receipt_id").agg(F.count(F.lit(1)).alias("_n"))
    per_category = per_receipt.groupBy("sale_hour", "category_name").agg(F.count(F.lit(1)).alias("receipts"))
    hour_receipts = per_receipt.select("sale_hour", "receipt_id").distinct()
    per_hour = hour_receipts.groupBy("sale_hour").agg(F.count(F.lit(1)).alias("hour_receipts"))
    mixed = per_category.join(per_hour, "sale_hour")
    return mixed.withColumn("share", F.col("receipts") / F.col("hour_receipts"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Receipts, units and stored amount by number of lines on the receipt."""
    per_receipt = lines.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum("quantity").alias("units"), _sum("line_total").alias("amount")
    )
    return per_receipt.groupBy("lines").agg(
        F.count(F.lit(1)).alias("receipts"), _sum("units").alias("units"), _sum("amount").alias("amount")
    )


def duplicate_lines_by_location(lines: DataFrame) -> DataFrame:
    """Per location: lines, distinct lines (all 20 columns equal, NULLs
    equal) and the lines that repeat another."""
    copies = lines.groupBy("location", line_digest().alias("line")).agg(F.count(F.lit(1)).alias("copies"))
    per_location = copies.groupBy("location").agg(
        _sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_location.withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines"))


_BLANK = r"^[ \t\x{3000}]*\z"
_EDGE_BLANK = r"^[ \t\x{3000}]|[ \t\x{3000}]\z"


def pos_lines_quality_profile(lines: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank text values, values with a leading or
    trailing blank, and distinct non-NULL values.

    The 20 columns are unpivoted into (column, value) pairs and counted per
    distinct value first, so one shuffle serves all columns; the per-value
    counts are combined map-side.
    """
    text = {name for name, kind in POS_COLUMNS if kind == "string"}
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"), F.lit(name in text).alias("is_text"))
            for name, _ in POS_COLUMNS
        ]
    )
    values = lines.select(F.inline(pairs)).groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    is_text = F.col("is_text")
    profile = values.groupBy("column_name").agg(
        _sum("n").alias("rows"),
        F.coalesce(_sum(F.when(v.isNull(), F.col("n"))), F.lit(0).cast("bigint")).alias("nulls"),
        F.coalesce(_sum(F.when(is_text & v.rlike(_BLANK), F.col("n"))), F.lit(0).cast("bigint")).alias("blanks"),
        F.coalesce(_sum(F.when(is_text & v.rlike(_EDGE_BLANK), F.col("n"))), F.lit(0).cast("bigint")).alias("edge_blank"),
        F.count(v).alias("distinct_values"),
    )
    return profile.select("column_name", "rows", "nulls", "blanks", "edge_blank", "distinct_values")


CONSISTENCY_COLUMNS = (
    "location",
    "sale_year",
    "sale_month",
    "sale_day",
    "sale_hour",
    "sale_minute",
    "sale_second",
    "buyer_sex",
    "buyer_age",
)


def receipt_consistency_check(lines: DataFrame, columns=CONSISTENCY_COLUMNS) -> DataFrame:
    """Receipts whose lines disagree on attributes one receipt should share.

    A column is mixed when the 64-bit hashes of its values differ (min != max);
    NULL has a hash of its own. Numbers of fixed size can be summed up in place,
    while a smallest and greatest text would need all lines sorted first.
    """
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in columns:
        aggs += [F.min(F.xxhash64(c)).alias(f"{c}__min"), F.max(F.xxhash64(c)).alias(f"{c}__max")]
    grouped = lines.groupBy("receipt_id").agg(*aggs)
    flags = []
    for c in columns:
        flags.append(F.when(F.col(f"{c}__min") != F.col(f"{c}__max"), F.lit(c)))
    named = grouped.select("receipt_id", "lines", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("mixed"))
    return named.filter(F.size("mixed") > 0)


def items_bought_with_category(lines: DataFrame, anchor: str = RICE_BALL) -> DataFrame:
    """Units of other products on receipts holding an ``anchor`` line, and
    the number of such receipts holding each product."""
    on_anchor = lines_of_receipts_with(lines, F.col("category_name") == F.lit(anchor))
    others = on_anchor.filter(F.col("category_name") != F.lit(anchor))
    per_receipt = others.groupBy("item_name", "category_name", "receipt_id").agg(_sum("quantity").alias("units"))
    return per_receipt.groupBy("item_name", "category_name").agg(
        _sum("units").alias("units"), F.count(F.lit(1)).alias("receipts")
    )


def approx_receipts_by_category(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct receipts per category estimated with HyperLogLog++ (standard
    error ``relative_error``), and the exact line count.

    The sketch is a fixed-size aggregation buffer, so the estimate costs
    the same memory per category however many receipts there are.
    """
    return lines.groupBy("category_name").agg(
        F.approx_count_distinct("receipt_id", relative_error).cast("double").alias("approx_receipts"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_receipt_total_quantiles_by_sex(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of receipt totals per buyer sex, from
    Spark's quantile summaries (rank error at most 1/``accuracy`` of the
    group), with the exact receipt count."""
    per_receipt = receipts(lines, "receipt_id", ["buyer_sex"], "line_total")
    q = F.percentile_approx("receipt_total", [0.5, 0.9, 0.99], accuracy)
    grouped = per_receipt.groupBy("buyer_sex").agg(F.count(F.lit(1)).alias("receipts"), q.alias("q"))
    return grouped.select(
        "buyer_sex",
        "receipts",
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )


def approx_top_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units are at least ``share`` of all units.

    The per-product sums are exact: with map-side combining the only shuffle
    carries one partial sum per product per task, the size of the product
    catalogue, so a sketch would save nothing and add error. The sums are
    written once and the grand total is a scalar subquery over them, so the
    lines are scanned a single time.
    """
    per_item = lines.groupBy("item_name").agg(_sum("quantity").alias("units"))
    per_item = save_table(per_item, fresh_folder(lines.sparkSession, "units_per_item"))
    total = per_item.agg(F.sum("units")).scalar()
    return per_item.filter(F.col("units") >= F.lit(share) * total).select(
        "item_name", F.col("units").cast("double").alias("approx_units")
    )


def store_category_mix(lines: DataFrame) -> DataFrame:
    """Each store location's share of its lines per category against the
    chain-wide share: index = store share / chain share (1.0 is typical).

    The per-(location, category) counts are one grouped aggregate; store and
    category totals are windows over those counts partitioned by store and
    by category, and the chain total is a scalar subquery. The counts are
    written once, so the subquery reads them instead of rescanning lines.
    """
    counts = lines.groupBy("location", "category_name").agg(
        F.count(F.lit(1)).alias("lines"), _sum("line_total").alias("amount")
    )
    counts = save_table(counts, fresh_folder(lines.sparkSession, "store_category_counts"))
    store_lines = F.sum("lines").over(Window.partitionBy("location"))
    category_lines = F.sum("lines").over(Window.partitionBy("category_name"))
    all_lines = counts.agg(F.sum("lines")).scalar()
    mixed = counts.select(
        "location",
        "category_name",
        "lines",
        "amount",
        (F.col("lines") / store_lines).alias("store_share"),
        (category_lines / all_lines).alias("chain_share"),
    )
    return mixed.withColumn("mix_index", F.col("store_share") / F.col("chain_share"))


def repeat_item_share_by_category(lines: DataFrame, min_units: int = 2) -> DataFrame:
    """Per category: receipts holding it, receipts where one of its products
    was bought ``min_units`` times or more (units summed over the receipt's
    lines of that product), and their share."""
    per_item = lines.groupBy("category_name", "receipt_id", "item_name").agg(_sum("quantity").alias("units"))
    per_receipt = per_item.groupBy("category_name", "receipt_id").agg(
        F.max((F.col("units") >= min_units).cast("int")).alias("repeat")
    )
    per_category = per_receipt.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("receipts"), _sum("repeat").alias("repeat_receipts")
    )
    return per_category.withColumn("share", F.col("repeat_receipts") / F.col("receipts"))


def new_item_first_weeks(lines: DataFrame, category: str = NEW_ITEM, days: int = 28) -> DataFrame:
    """For each product in the new-item category: its launch date, and the
    units and receipts of the ``days`` days from then.

    A few lines carry dates long before a product was sold. The launch is
    therefore the first sale date whose next ``days`` days sell at least a
    tenth of what such a period sells on average over the product's sale
    dates, or the first sale date if there is none, as for a product with
    returns only; ``earlier_units`` has the units dated before it. Dates are
    calendar dates built from the text fields (padded or not); lines whose
    fields do not form a date are left out.
    """
    dated = in_category(lines, category).withColumn("date", calendar_date()).filter(F.col("date").isNotNull())
    daily = dated.groupBy("item_name", "date").agg(_sum("quantity").alias("units"))
    ahead = Window.partitionBy("item_name").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    periods = daily.withColumn("_next", F.sum("units").over(ahead))
    periods = periods.withColumn("_usual", F.avg("_next").over(Window.partitionBy("item_name")))
    fitting = F.when(F.col("_next") >= 0.1 * F.col("_usual"), F.col("date"))
    launch = periods.groupBy("item_name").agg(F.coalesce(F.min(fitting), F.min("date")).alias("first_sale_date"))
    per_receipt = (
        dated.join(launch, "item_name")
        .withColumn("_day", F.datediff("date", "first_sale_date"))
        .filter(F.col("_day") < days)
        .groupBy("item_name", "first_sale_date", "receipt_id", (F.col("_day") < 0).alias("_early"))
        .agg(_sum("quantity").alias("units"))
    )
    return per_receipt.groupBy("item_name", "first_sale_date").agg(
        F.coalesce(_sum(F.when(~F.col("_early"), F.col("units"))), F.lit(0)).alias("units"),
        F.count_if(~F.col("_early")).alias("receipts"),
        F.coalesce(_sum(F.when(F.col("_early"), F.col("units"))), F.lit(0)).alias("earlier_units"),
    )


def _runner(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_pos_lines(spark, tables_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__name__} over the POS lines in ``tables_dir``."
    return run


run_units_by_category = _runner(units_by_category)
run_category_monthly_units_revenue = _runner(category_monthly_units_revenue)
run_category_units_by_hour = _runner(category_units_by_hour)
run_category_units_by_location_code = _runner(category_units_by_location_code)
run_category_units_by_sex_age = _runner(category_units_by_sex_age)
run_top_items_by_category = _runner(top_items_by_category)
run_item_abc_classes = _runner(item_abc_classes)
run_money_measure_gap_by_category = _runner(money_measure_gap_by_category)
run_discount_depth_by_store_month = _runner(discount_depth_by_store_month)
run_avg_payment_by_location_code = _runner(avg_payment_by_location_code)
run_avg_payment_by_sex_age = _runner(avg_payment_by_sex_age)
run_store_daily_sales = _runner(store_daily_sales)
run_store_hour_traffic = _runner(store_hour_traffic)
run_store_category_mix = _runner(store_category_mix)
run_new_item_first_weeks = _runner(new_item_first_weeks)
run_repeat_item_share_by_category = _runner(repeat_item_share_by_category)
run_alcohol_receipt_share_by_hour = _runner(alcohol_receipt_share_by_hour)
run_hourly_category_mix = _runner(hourly_category_mix)
run_basket_size_distribution = _runner(basket_size_distribution)
run_duplicate_lines_by_location = _runner(duplicate_lines_by_location)
run_pos_lines_quality_profile = _runner(pos_lines_quality_profile)
run_receipt_consistency_check = _runner(receipt_consistency_check)
run_items_bought_with_category = _runner(items_bought_with_category)
run_approx_receipts_by_category = _runner(approx_receipts_by_category)
run_approx_receipt_total_quantiles_by_sex = _runner(approx_receipt_total_quantiles_by_sex)
run_approx_top_items = _runner(approx_top_items)
