"""Forecast daily orders from a recent level and multiplicative weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, datediff, floor, lit

from orderlake.functions.money import total
from orderlake.operators.joins import lookup
from orderlake.operators.rows import one_per_id, drop_null_rows
from orderlake.sources.scratch import materialize

LEVEL_HALF_LIFE_WEEKS = 1.5
SEASONALITY_HALF_LIFE_WEEKS = 26.0


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count deduplicated orders per `orders_date` as `actual_orders`."""
    dated_orders = drop_null_rows(one_per_id(orders), "orders_date")
    return dated_orders.groupBy("orders_date").agg(count("*").alias("actual_orders"))


def forecast_daily_orders(
    daily_counts: DataFrame,
    start_date: date,
    horizon_days: int,
    level_half_life: float = LEVEL_HALF_LIFE_WEEKS,
    seasonality_half_life: float = SEASONALITY_HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return `forecast_orders` for `horizon_days` days from `start_date`, using all prior days.

    Weekly weights decay exponentially with age. The short `level_half_life` sets the expected
    weekly volume. The long `seasonality_half_life` sets each weekday's share of it, with add-one
    smoothing so that sparse data tends towards uniform shares.
    """
    age_days = datediff(lit(start_date), "orders_date")

    def apply_decay(half_life: float) -> Column:
        return col("actual_orders") * F.pow(0.5, floor((age_days - 1) / 7) / half_life)

    history = daily_counts.filter(age_days >= 1)
    level_total, seasonality_total, history_days = history.select(
        total(apply_decay(level_half_life)),
        total(apply_decay(seasonality_half_life)),
        F.max(age_days),
    ).first()
    weight_sum = sum(
        0.5 ** (day // 7 / level_half_life) for day in range(history_days or 1)
    )
    weekly_level = 7 * level_total / weight_sum

    weekday = F.weekday("orders_date").alias("weekday")
    seasonality = history.groupBy(weekday).agg(
        F.sum(apply_decay(seasonality_half_life)).alias("weekday_orders")
    )
    weekday_share = (coalesce("weekday_orders", lit(0)) + 1) / (seasonality_total + 7)
    calendar = daily_counts.sparkSession.range(horizon_days, numPartitions=1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("orders_date")
    )
    return lookup(calendar.select("*", weekday), seasonality, "weekday").select(
        "orders_date", (weekday_share * weekly_level).alias("forecast_orders")
    )


def backtest(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the last `horizon_days` days and return their forecasts alongside the actuals."""
    daily_counts = materialize(count_daily_orders(orders))
    last_date = daily_counts.select(F.max("orders_date")).first()[0]
    if last_date is None:
        return daily_counts.withColumn("forecast_orders", lit(0.0))
    forecast = forecast_daily_orders(
        daily_counts, last_date - timedelta(horizon_days - 1), horizon_days
    )
    with_actuals = lookup(forecast, daily_counts, "orders_date").fillna(
        {"actual_orders": 0}
    )
    return with_actuals.select("orders_date", "actual_orders", "forecast_orders")
