"""Results stay exact when one receipt holds a third of all lines and the
adaptive planner splits its partitions."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from konbini.plans import analytics, market_basket, reports
from konbini.schema import POS_COLUMN_NAMES, POS_SCHEMA
from tests.helpers import normalised

CATEGORIES = ["ビール・発泡酒", "おにぎり・おむすび", "米菓", "お茶・水", "日本酒", "パン"]


def _rows(n_lines: int = 6000):
    # Made-up lines: receipt HOT holds a third of them, the rest are small receipts.
    rows = []
    for i in range(n_lines):
        receipt = "HOT" if i % 3 == 0 else f"R{i // 4:05d}"
        category = CATEGORIES[i % len(CATEGORIES)]
        item = f"item{(i * 7) % 40:02d}"
        sex = None if i % 97 == 0 else str(1 + i % 2)
        rows.append(
            ("駅前1", receipt, "2014", "01", "03", "5", "0", f"{i % 24:02d}", "00", "00", sex, "3", item, None, 100 + i % 5, 1 + i % 3, 100, None, "001", category)
        )
    return rows


@pytest.fixture
def skewed(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    rows = _rows(30000)
    yield spark.createDataFrame(rows, POS_SCHEMA), rows
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _duck(rows, sql):
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=POS_COLUMN_NAMES)
    con.register("frame", frame)
    casts = ", ".join(f"CAST({c} AS {'BIGINT' if c in ('unit_price', 'quantity', 'line_total') else 'VARCHAR'}) AS {c}" for c in POS_COLUMN_NAMES)
    con.execute(f"CREATE TABLE pos_lines AS SELECT {casts} FROM frame")
    return con.execute(sql).fetchall()


def test_pairs_and_consistency_under_skew(skewed):
    lines, rows = skewed
    from konbini.plans import result_sql

    assert normalised(market_basket.item_pair_receipts(lines).collect()) == normalised(_duck(rows, result_sql("item_pair_receipts")))
    assert normalised(analytics.receipt_consistency_check(lines).collect()) == normalised(
        _duck(rows, result_sql("receipt_consistency_check"))
    )
    assert normalised(analytics.items_bought_with_category(lines).collect()) == normalised(_duck(rows, result_sql("items_bought_with_category")))


def test_hot_receipt_partition_is_split(skewed):
    lines, _ = skewed
    df = reports.alcohol_basket_lines(lines)
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
