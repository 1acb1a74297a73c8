"""Forecasts to plan with: monthly demand, products without a history, and likely ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import DEFAULT_HORIZON, DEFAULT_PARAMS, FEATURES, TARGETS, TrainParams
from salescast.functions.calendar import date_lit
from salescast.functions.numeric import is_finite, safe_inverse
from salescast.functions.text import normalise_category
from salescast.operators import sale_months, scoring, training
from salescast.operators.series import SALE_TYPE
from salescast.plans.runs import scratch_store
from salescast.sources.tables import read_table
from salescast.sources.txn import txn_daily, txn_transactions
from salescast.stores import tables as st
from salescast.stores.versioned import VersionedStore

# The first day that counts as coming; sales and forecasts of earlier days are past.
TODAY = dt.date(2015, 1, 1)

# Products with a shorter history show no seasons and are planned at their mean.
SEASON_DAYS = 365


def _horizon_months(start: dt.date, end: dt.date) -> Column:
    """The months of [start, end), each with the number of its days and the sums of their features."""
    days: dict[dt.date, list[dt.date]] = {}
    for i in range((end - start).days):
        day = start + dt.timedelta(i)
        days.setdefault(day.replace(day=1), []).append(day)
    total = lambda part, own: F.lit(float(sum(getattr(d, part) for d in own))).alias(f"sum_{part}")
    months = [
        F.struct(F.lit(month).alias("month"), F.lit(len(own)).alias("days"), *(total(part, own) for part in FEATURES))
        for month, own in days.items()
    ]
    return F.inline(F.array(*months))


def monthly_demand(
    transactions: DataFrame,
    catalog: DataFrame,
    today: dt.date = TODAY,
    horizon: tuple[dt.date, dt.date] = DEFAULT_HORIZON,
    params: TrainParams = DEFAULT_PARAMS,
) -> DataFrame:
    """`sku, month, volume, sale`: demand per catalog product and month, days without sales included.

    Models are trained on every calendar day from a product's first sale up to before `today`. Those days are never
    listed: sales and idle days are summed per month, and as forecasts are linear in the date, so is a month of them.
    """
    sold = sale_months.sale_months(transactions.where(F.col("day") < date_lit(today)))
    sold = sold.join(catalog.select("sku"), "sku", "left_semi")
    first = F.min(F.date_add("month", F.expr("bit_count((days & -days) - 1)"))).alias("day")
    calendar = sale_months.idle_months(sold.groupBy("sku").agg(first), today)
    # The calendar has every day already, so sales add only their sums, and months need not be merged.
    months = calendar.unionByName(sold.withColumn("days", F.lit(0)))
    fits = training.train_wide(sale_months.moments(months), params)

    def demand(target: str) -> Column:
        seasons = sum(
            F.get(f"{target}_weights", j) * safe_inverse(F.get("std", j)) * (F.col(f"sum_{part}") - F.col("days") * F.get("mean", j))
            for j, part in enumerate(FEATURES)
        )
        seasons = F.when(F.col("n") < SEASON_DAYS, 0.0).otherwise(seasons)
        return (F.col("days") * F.col(f"{target}_intercept") + seasons).alias(target)

    return fits.select("*", _horizon_months(*horizon)).select("sku", "month", *(demand(t) for t in TARGETS))


def _whole(raw: Column) -> Column:
    """`raw` truncated toward zero, or rounded where only rounding errors part it from a whole number."""
    near = F.round(raw)
    whole = F.when(F.abs(raw - near) <= 1e-6, near).otherwise(raw)
    return F.when(is_finite(raw), whole.try_cast("bigint"))


def forecast_new_products(
    store: VersionedStore,
    transactions: DataFrame,
    products: DataFrame,
    horizon: tuple[dt.date, dt.date] = DEFAULT_HORIZON,
    params: TrainParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Forecast `products` (sku, category) that never sold like an average selling day in their category.

    A category's models are trained on the daily rows of all its products. The forecasts replace those of the same
    products and days in the forecast store. New products of a category without sales go to the store's table
    `unforecast_products`. Returns `sku, fc_date, volume, sale, raw_volume, raw_sale`.
    """
    v = store.next_version()
    months = store.write(v, "product_months", sale_months.sale_months(transactions))
    category = normalise_category(F.col("category")).alias("category")
    listed = products.where("sku is not null").select("sku", category).dropDuplicates(["sku"])
    fits = training.train_wide(sale_months.moments(months.join(listed, "sku"), ["category"]), params, ["category"])
    new = listed.join(months.select("sku").distinct(), "sku", "left_anti")
    same = new["category"].eqNullSafe(fits["category"])
    new = store.write(v, "new_products", new.join(fits, same, "left").drop(fits["category"]))
    days = scoring.predict(new.where("n > 0"), *horizon, fit_intercept=True)
    days = days.select("sku", "fc_date", *(_whole(F.col(f"raw_{t}")).alias(t) for t in TARGETS), *(f"raw_{t}" for t in TARGETS))
    forecasts = store.write(v, "forecasts", days)
    written_at = st.save_time(store.append_table("forecast_store"), column="written_at")
    store.write(v, "forecast_store", st.storable_forecasts(forecasts, written_at))
    store.write(v, "unforecast_products", new.where("n is null").select("sku", "category"))
    store.commit(v)
    return forecasts


def forecast_ranges_of(forecasts: DataFrame, writes: DataFrame, daily: DataFrame, today: dt.date = TODAY, tail: int = 20) -> DataFrame:
    """Coming `forecasts` with the low and high that past errors of the same product suggest.

    A past day's error is its sales, zero if there were none, minus the forecast last written before the day began.
    One in `tail` errors lies below the low, and one in `tail` above the high. A product has at most one error per day,
    so its sorted errors stay short. Both are null for a product without errors.
    """
    known = writes.where((F.col("fc_date") < date_lit(today)) & (F.col("written_at") < F.col("fc_date").cast("timestamp_ntz")))
    last = F.max_by(F.struct(*TARGETS), F.struct("written_at", "write_id")).alias("last")
    known = known.groupBy("sku", "fc_date").agg(last)
    actual = daily.select("sku", F.col("day").alias("fc_date"), *TARGETS)
    kinds = {"volume": "bigint", "sale": SALE_TYPE}
    error = {t: (F.coalesce(F.col(t), F.lit(0)) - F.col(f"last.{t}")).cast(kind) for t, kind in kinds.items()}
    errors = known.join(actual, ["sku", "fc_date"], "left").groupBy("sku").agg(
        F.count("*").alias("n"), *(F.array_sort(F.collect_list(e)).alias(f"{t}_errors") for t, e in error.items())
    )
    coming = forecasts.where(F.col("fc_date") >= date_lit(today)).join(errors, "sku", "left")
    place = F.ceil(F.col("n") / tail).cast("int")
    limit = lambda t, at: (F.col(t) + F.get(f"{t}_errors", at)).cast(kinds[t])
    return coming.select(
        "sku", "fc_date", F.coalesce("n", F.lit(0)).alias("n"),
        *(c for t in TARGETS for c in (F.col(t), limit(t, place - 1).alias(f"{t}_low"), limit(t, (F.col("n") - place).cast("int")).alias(f"{t}_high"))),
    )


def demand_plan(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand for 2015 per catalog product, from the sales before."""
    txn = txn_transactions(read_table(spark, root, "txn_records"))
    return monthly_demand(txn, read_table(spark, root, "products"))


def new_product_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of catalog products that never sold, from the sales of their category."""
    store = scratch_store(spark, root, "new-products")
    txn = txn_transactions(read_table(spark, root, "txn_records"))
    return forecast_new_products(store, txn, read_table(spark, root, "products"))


def forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts of coming days with a likely low and high."""
    read = lambda name: read_table(spark, root, name)
    return forecast_ranges_of(read("forecast_store"), read("forecast_writes"), txn_daily(read("txn_records")))
