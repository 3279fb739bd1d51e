"""Expected sales of every product in the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOWS = (1, 2, 3, 4, 6, 9, 12)  # months of sales to average
TRIALS = (1, 2, 3)  # months before the coming one on which the windows are tried
SIMPLE = 4  # months of the simple average


def _units(first: int, last: int) -> Column:
    """Units sold from ``last`` to ``first`` months before the coming one."""
    return F.coalesce(F.sum(F.when(F.col("age").between(first, last), F.col("quantity").cast("long"))), F.lit(0))


def _average(age: int, window: int) -> Column:
    """The mean of the ``window`` months before the month of ``age``, never negative."""
    return F.greatest(_units(age + 1, age + window), F.lit(0)) / window


def forecast_product_demand(products: DataFrame, items: DataFrame, orders: DataFrame,
                            as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """(product_id, expected_units) for the month that starts at ``as_of``, and its errors.

    A product is expected to sell its monthly average over the latest months.
    How many months is learnt: the window that would have missed the last
    months' sales by the fewest units over all products.  Sales from ``as_of``
    on are only used for the second table, one row with the units by which
    this forecast (``error``) and the simple average of SIMPLE months
    (``simple_error``) miss the sales of the coming month, as far as known.
    """
    age = (as_of.year * 12 + as_of.month) - (F.year("created_at") * 12 + F.month("created_at"))
    dated = orders.select(F.col("id").alias("order_id"), age.alias("age")).filter(F.col("age").between(0, max(TRIALS) + max(WINDOWS)))
    sold = items.join(dated, "order_id").groupBy("product_id", "age").agg(F.sum("quantity").alias("quantity"))
    sums = [_units(age, age).alias(f"sold_{age}") for age in (0, *TRIALS)]
    sums += [_average(age, w).alias(f"mean_{age}_{w}") for age in (0, *TRIALS) for w in WINDOWS]
    history = (products.select(F.col("id").alias("product_id")).distinct().join(sold, "product_id", "left")
               .groupBy("product_id").agg(*sums).checkpoint())

    def missed(age: int, window: int) -> Column:
        return F.sum(F.abs(F.col(f"mean_{age}_{window}") - F.col(f"sold_{age}")))

    tried = history.agg(*[sum(missed(age, w) for age in TRIALS).alias(str(w)) for w in WINDOWS]).first()
    window = min(WINDOWS, key=lambda w: (tried[str(w)] or 0, w))
    forecast = history.select("product_id", F.col(f"mean_0_{window}").cast("double").alias("expected_units"))
    errors = history.agg(missed(0, window).alias("error"), missed(0, SIMPLE).alias("simple_error"))
    return forecast, errors.withColumn("months", F.lit(window))
