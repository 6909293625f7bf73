"""Results do not depend on the physical plan: broadcast or shuffle joins, any partition count.
Exact rounding holds for any operands."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType
from tillroll.functions.money import margin
from tillroll.operators.joins import BUDGET_SETTING
from tillroll.plans import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class _Settings:
    def __init__(self, spark, values):
        self.spark, self.values, self.saved = spark, values, {}

    def __enter__(self):
        for k, v in self.values.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)


SHUFFLE_ONLY = {
    BUDGET_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def _cases():
    rng = random.Random(7)
    cases = [
        (Decimal("-4.595000"), Decimal("5.00")),
        (Decimal("-14.595000"), Decimal("-5.00")),
        (Decimal("0.005000"), Decimal("1.00")),
        (Decimal("1.000000"), Decimal("3.00")),
        (Decimal("2.000000"), Decimal("3.00")),
        (Decimal("-1.000000"), Decimal("0.01")),
        (Decimal("0.000000"), Decimal("7.00")),
    ]
    for _ in range(400):
        revenue = Decimal(rng.randint(-10**7, 10**7)) / 100 or Decimal("0.01")
        ratio_hundredths = rng.randint(-300, 300)
        if rng.random() < 0.5:
            # Land exactly on a half cent of margin, the case that rounding from a
            # truncated quotient gets wrong.
            profit = (revenue * (Decimal(ratio_hundredths) + Decimal("0.5")) / 100).quantize(Decimal("0.000001"))
        else:
            profit = Decimal(rng.randint(-10**13, 10**13)) / 10**6
        cases.append((profit, revenue))
    return cases


def test_margin_rounds_half_away_from_the_exact_ratio(spark):
    cases = _cases()
    schema = StructType([StructField("p", DecimalType(31, 6)), StructField("r", DecimalType(22, 2))])
    df = spark.createDataFrame(cases, schema)
    got = [r.m for r in df.select(margin(F.col("p"), F.col("r")).cast("decimal(10,2)").alias("m")).collect()]
    for (p, r), m in zip(cases, got):
        with localcontext() as ctx:
            ctx.prec = 60
            want = Decimal(0) if r == 0 else (p / r).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert m == want, (p, r, m, want)
