"""Column functions on hand-built edge cases: rounding, parsing, tokens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardlake.functions.money import money_mean, money_sum
from cardlake.functions.parse import digits_only, expiry_date, plain_decimal
from cardlake.functions.tokens import product_tokens


def test_mean_of_one_and_one_oh_one_rounds_up(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "amount double")
    assert df.agg(money_mean("amount").alias("m")).collect()[0].m == 1.01


def test_mean_just_above_a_threshold_rounds_to_it(spark):
    # made-up amounts whose exact mean is 260.004
    df = spark.createDataFrame([(260.00,), (260.00,), (260.00,), (260.00,), (260.02,)], "amount double")
    assert df.agg(money_mean("amount").alias("m")).collect()[0].m == 260.0


def test_sums_and_means_keep_every_decimal_and_very_large_amounts(spark):
    df = spark.createDataFrame([(1.005,), (1.005,), (1.004,), (None,)], "amount double")
    got = df.agg(money_sum("amount").alias("s"), money_mean("amount", 3).alias("m")).first()
    assert (float(got.s), got.m) == (3.014, 1.005)
    large = spark.createDataFrame([(1e24,), (3e24,)], "amount double")
    got = large.agg(money_sum("amount").alias("s"), money_mean("amount").alias("m")).first()
    assert (float(got.s), got.m) == (4e24, 2e24)


def test_two_digit_years_and_impossible_expiry_dates(spark):
    df = spark.createDataFrame([("01/02/69",), ("01/02/70",), ("1/2/25",), ("13/45/27",), (None,), ("2025-01-02",)],
                               "t string")
    got = [r.d for r in df.select(expiry_date("t").alias("d")).collect()]
    assert got == [dt.date(2069, 1, 2), dt.date(1970, 1, 2), dt.date(2025, 1, 2), None, None, None]


def test_prices_and_warehouse_codes(spark):
    df = spark.createDataFrame([("$5.10", "WH--4"), ("12.30", " wh-7 "), ("€ 12,30", "WH-X"), (" 45.10 ", None)],
                               "price string, wh string")
    got = [(r.p, r.w) for r in df.select(plain_decimal("price").alias("p"), digits_only("wh").alias("w")).collect()]
    assert got == [(None, 4), (12.3, 7), (None, None), (45.1, None)]


def test_product_tokens_and_the_item_cap(spark):
    lists = [(1, None), (2, ""), (3, "4, 4"), (4, "4,x"), (5, "1, 2, 3, 4, 5, 6, 7, 8, 9")]
    df = spark.createDataFrame(lists, "k int, product_ids string")
    counts = dict(product_tokens(df).groupBy("k").count().collect())
    assert counts == {3: 2, 4: 1, 5: 9}
    capped = dict(product_tokens(df, max_items=8).groupBy("k").count().collect())
    assert capped[5] == 8
    assert product_tokens(df).where(F.col("k") == 3).select("product_id").distinct().collect()[0][0] == 4
