"""Forecast monthly revenue per category, three months ahead.

A forecast is the category's level plus trend, times a seasonal index shared by all categories.
Each component is a median, making it robust to outliers such as a misplaced decimal point, and
falls back to a neutral value when the series is too short to estimate it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label
from tillbook.functions.money import ratio
from tillbook.operators.reshape import records
from tillbook.sources.scratch import materialize

_LEVEL_MONTHS = 6
_TREND_MONTHS = 12


def forecast_revenue(monthly_revenue: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast from a gapless series of ``category``, numeric ``month`` and ``revenue``.

    The ``future`` role extends beyond the series. The ``backtest`` role holds out the last months,
    forecasts them from the earlier ones, and includes the actual revenue for comparison.
    """
    month, origin = F.col("month"), F.col("origin")
    last_month = F.col("last_month")
    origins = [
        {"role": "backtest", "origin": last_month - horizon},
        {"role": "future", "origin": last_month},
    ]
    series = (
        monthly_revenue.withColumn(
            "last_month", F.max(month).over(Window.partitionBy("category"))
        )
        .select("category", month, F.col("revenue").cast("double"), records(origins))
        .transform(materialize, "series")
    )
    history = series.filter(month <= origin).withColumn("season", month % 12)
    seasonality = _seasonal_indexes(history)

    targets = (
        series.select("category", "role", origin)
        .distinct()
        .withColumn("month", F.explode(F.sequence(origin + 1, origin + horizon)))
        .withColumn("season", month % 12)
    )
    adjusted = F.zeroifnull("level") + F.zeroifnull("trend") * (month - origin)
    forecast = F.greatest(adjusted * F.coalesce("index", F.lit(1.0)), F.lit(0.0))
    return (
        targets.join(
            _levels_and_trends(history, seasonality), ["category", "role"], "left"
        )
        .join(seasonality, ["role", "season"], "left")
        .join(series.drop("origin"), ["category", "role", "month"], "left")
        .select(
            "category",
            month_label(month).alias("order_year_month"),
            "role",
            F.when(F.col("role") == "backtest", F.zeroifnull("revenue")).alias(
                "actual_revenue"
            ),
            forecast.alias("forecast_revenue"),
        )
    )


def _seasonal_indexes(history: DataFrame) -> DataFrame:
    """Compute each calendar month's median ratio of revenue to its centred moving average."""
    centred_window = (
        Window.partitionBy("category", "role").orderBy("month").rowsBetween(-6, 6)
    )
    moving_avg = F.when(
        F.count("*").over(centred_window) == 13, F.avg("revenue").over(centred_window)
    )
    return (
        history.withColumn("relative", ratio(F.col("revenue"), moving_avg))
        .groupBy("role", "season")
        .agg(F.median("relative").alias("index"))
        .filter(F.col("index") > 0)
    )


def _levels_and_trends(history: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Estimate the seasonally adjusted level at the origin and the monthly trend.

    The trend is derived from year-over-year changes.
    """
    adjusted = F.col("adjusted")
    age = F.col("origin") - F.col("month")
    series_window = Window.partitionBy("category", "role")
    yearly_change = adjusted - F.lag(adjusted, 12).over(series_window.orderBy("month"))
    return (
        history.join(seasonality, ["role", "season"], "left")
        .withColumn("adjusted", F.col("revenue") / F.coalesce("index", F.lit(1.0)))
        .withColumn("change", yearly_change / 12)
        .filter(age < _TREND_MONTHS)
        .withColumn("trend", F.zeroifnull(F.median("change").over(series_window)))
        .filter(age < _LEVEL_MONTHS)
        .groupBy("category", "role", "trend")
        .agg(F.median(adjusted + F.col("trend") * age).alias("level"))
    )
