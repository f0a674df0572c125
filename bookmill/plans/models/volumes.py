"""Daily book volume forecast: each client's daily mean times a weekday seasonality factor shared by all clients."""

import logging
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from bookmill import filesystem
from bookmill.functions.clock import utc_day
from bookmill.schemas import TX_HEADER
from bookmill.scratch import materialize, new_scratch_path
from bookmill.sources.tables import read_table

logger = logging.getLogger(__name__)

TEST_DAYS = 14
_WEEKDAYS = range(7)


def count_daily_books(headers: DataFrame) -> DataFrame:
    return headers.groupBy("initg_pty", utc_day("created_at").alias("day")).agg(
        expr("count(*) AS books")
    )


def compute_weekday_factors(
    books_per_day: dict[date, int], first_day: date, num_days: int
) -> list[float]:
    """Return each weekday's typical volume relative to the daily mean, starting with Monday.

    Each weekday's highest count is capped at its second highest (winsorized), so that a one-off backlog is not
    mistaken for seasonality. Weekday effects are then shrunk toward the mean to the extent that noise explains them.
    """
    counts_by_weekday = defaultdict(list)
    for day in (first_day + timedelta(n) for n in range(num_days)):
        counts_by_weekday[day.weekday()].append(books_per_day.get(day, 0))
    for counts in counts_by_weekday.values():
        if len(counts) > 2:
            counts.sort()
            counts[-1] = counts[-2]

    winsorized_mean = sum(map(sum, counts_by_weekday.values())) / num_days
    if not winsorized_mean:
        return [1.0 for _ in _WEEKDAYS]
    deviations = {
        weekday: fmean(counts) - winsorized_mean
        for weekday, counts in counts_by_weekday.items()
    }
    chi_square = (
        sum(
            len(counts_by_weekday[weekday]) * deviation**2
            for weekday, deviation in deviations.items()
        )
        / winsorized_mean
    )
    seasonal_weight = (
        max(1 - (len(counts_by_weekday) - 1) / chi_square, 0) if chi_square else 0
    )
    daily_mean = sum(books_per_day.values()) / num_days
    return [
        (winsorized_mean + seasonal_weight * deviations.get(weekday, 0)) / daily_mean
        for weekday in _WEEKDAYS
    ]


def train_volume_model(
    daily_counts: DataFrame, first_day: date, last_day: date, folder: str
) -> None:
    """Fit a model on `first_day` through `last_day` and save it. Days without books count as 0."""
    training = daily_counts.filter(col("day").between(first_day, last_day))
    num_days = max((last_day - first_day).days + 1, 1)
    training.groupBy("initg_pty").agg(
        (F.sum("books") / num_days).alias("daily_mean")
    ).write.parquet(f"{folder}/clients")
    books_per_day = dict(training.groupBy("day").sum("books").collect())
    factors = compute_weekday_factors(books_per_day, first_day, num_days)
    filesystem.write_json(
        daily_counts.sparkSession, f"{folder}/weekdays.json", {"factors": factors}
    )


def forecast_volumes(
    spark: SparkSession, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Return a forecast for each client in the saved model and each day from `first_day` through `last_day`."""
    factors = lit(filesystem.read_json(spark, f"{folder}/weekdays.json")["factors"])
    return (
        spark.read.parquet(f"{folder}/clients")
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .select(
            "initg_pty",
            "day",
            (col("daily_mean") * factors[F.weekday("day")]).alias("forecast_books"),
        )
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backtest on the last two weeks: train on earlier days and return each client's daily forecasts and actuals."""
    folder = folder or new_scratch_path(spark, "volume-model")
    daily_counts = materialize(
        count_daily_books(read_table(spark, data_dir, TX_HEADER))
    )
    first_day, last_day = (
        day or date.today()
        for day in daily_counts.selectExpr("min(day)", "max(day)").collect()[0]
    )
    training_end = last_day - timedelta(TEST_DAYS)
    train_volume_model(daily_counts, first_day, training_end, folder)
    backtest = (
        forecast_volumes(spark, folder, training_end + timedelta(1), last_day)
        .join(daily_counts, ["initg_pty", "day"], "left")
        .selectExpr(
            "initg_pty",
            "day AS forecast_day",
            "ifnull(books, 0) AS actual_books",
            "forecast_books",
        )
    )
    metrics = (
        backtest.selectExpr("sqrt(avg(pow(forecast_books - actual_books, 2))) AS rmse")
        .collect()[0]
        .asDict()
    )
    filesystem.write_json(spark, f"{folder}/test_days.json", metrics)
    logger.info("error of the volume forecast on the test days: %s", metrics)
    return backtest
