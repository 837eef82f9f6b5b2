"""The point-of-sale line layout and the literals the reports match on.

A POS line is one item line of a receipt: 20 positional fields, every
dimension kept as text and compared verbatim (so ``7`` and ``07`` are
different hours), three integer measures.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

# The 20 POS columns in file order, with their types.
POS_COLUMNS: list[tuple[str, str]] = [
    ("location", "string"),
    ("receipt_id", "string"),
    ("sale_year", "string"),
    ("sale_month", "string"),
    ("sale_day", "string"),
    ("weekday_flag", "string"),
    ("holiday_flag", "string"),
    ("sale_hour", "string"),
    ("sale_minute", "string"),
    ("sale_second", "string"),
    ("buyer_sex", "string"),
    ("buyer_age", "string"),
    ("item_name", "string"),
    ("jan_code", "string"),
    ("unit_price", "bigint"),
    ("quantity", "bigint"),
    ("line_total", "bigint"),
    ("maker", "string"),
    ("category_code", "string"),
    ("category_name", "string"),
]

POS_COLUMN_NAMES: list[str] = [name for name, _ in POS_COLUMNS]
MEASURE_COLUMNS: list[str] = ["unit_price", "quantity", "line_total"]
TEXT_COLUMNS: list[str] = [n for n, t in POS_COLUMNS if t == "string"]

POS_SCHEMA = StructType(
    [StructField(n, LongType() if t == "bigint" else StringType(), True) for n, t in POS_COLUMNS]
)

# Delivered POS files: one row per text line as received.
DROPS_SCHEMA = StructType(
    [
        StructField("drop_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("received_at", TimestampNTZType(), True),
        StructField("line", StringType(), True),
    ]
)

# Stored result files of earlier runs: one row per text line.
REPORT_FILES_SCHEMA = StructType(
    [
        StructField("report", StringType(), True),
        StructField("file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

# Receipt heads: what the register noted when it closed a receipt.
HEADS_SCHEMA = StructType(
    [
        StructField("receipt_id", StringType(), True),
        StructField("store_code", StringType(), True),
        StructField("line_count", LongType(), True),
        StructField("amount", LongType(), True),
    ]
)

# Priced sales: one row per item line, with the price charged.
PRICED_SALES_SCHEMA = StructType(
    [
        StructField("store_code", StringType(), True),
        StructField("sale_date", DateType(), True),
        StructField("item_name", StringType(), True),
        StructField("category_name", StringType(), True),
        StructField("unit_price", LongType(), True),
        StructField("quantity", LongType(), True),
    ]
)

# Category names the single-category reports select (exact match).
RICE_BALL = "おにぎり・おむすび"  # rice balls
NEW_ITEM = "新規アイテム"  # the "new item" category
CONDOM = "コンドーム・スキン"  # condoms

# Alcohol keywords: beer, liquor, chuhai, wine, whisky, cocktail. A category
# is alcohol when its name contains any of them as a plain substring.
ALCOHOL_KEYWORDS: tuple[str, ...] = ("ビール", "酒", "チューハイ", "ワイン", "ウイスキー", "カクテル")

# Store location names and their codes: office district, station front,
# roadside, residential. Any other location is coded BAD_LOCATION.
LOCATION_CODES: dict[str, str] = {
    "オフィス街1": "1",
    "駅前1": "2",
    "ロードサイド1": "3",
    "住宅街1": "4",
}
BAD_LOCATION = "Bad Status"

# Label of the single row of the rice-ball total report.
RICE_BALL_LABEL = "onigiri"
