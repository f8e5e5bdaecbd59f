"""Forecast daily loans per item type to help plan desk staffing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    pmod,
    when,
    zeroifnull,
)

from circulation.functions.lending import days_between
from circulation.functions.text import folded, is_one_of
from circulation.operators.joins import skew_join
from circulation.policy import ITEM_TYPES
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables

DEFAULT_START = date(2023, 3, 23)

_BASELINE_DAYS = 56
# Exactly 52 weeks, so that weekdays stay aligned year over year.
_SEASONAL_PERIOD_DAYS = 364
_YEARS_COMPARED = 3
# Pseudo-count, in loans, that shrinks the seasonal factor towards 1.
_SEASON_PRIOR = 200


def forecast_daily_loans(
    loans: DataFrame, catalogue: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily loans per item type for `days` days from `start`.

    The forecast uses only data before `start`. It multiplies the type's trailing eight-week mean
    by a day-of-week factor from the last year and a seasonal factor from previous years. Both
    factors are pooled across item types to keep them stable for low-volume types.
    """
    item_types = catalogue.filter(is_one_of("item_type", *ITEM_TYPES)).select(
        "item_id", folded("item_type").alias("item_type")
    )
    history_start = date_sub(
        lit(start), _YEARS_COMPARED * _SEASONAL_PERIOD_DAYS + _BASELINE_DAYS
    )
    daily_counts = materialise(
        skew_join(
            loans.filter(col("loan_date") >= history_start), item_types, "item_id"
        )
        .groupBy("item_type", days_between(lit(start), "loan_date").alias("offset"))
        .agg(count("*").alias("actual_loans"))
    )
    baseline = _sum_loans_in_range(-_BASELINE_DAYS, 0) / _BASELINE_DAYS
    baselines = daily_counts.groupBy("item_type").agg(baseline.alias("level"))
    weekday_factors, seasonal_factor = _estimate_seasonal_factors(
        daily_counts.filter("offset < 0"), days
    )
    forecast = (
        zeroifnull("level") * lit(weekday_factors)[col("offset") % 7] * seasonal_factor
    )
    forecast_grid = loans.sparkSession.range(days).select(
        col("id").cast("int").alias("offset"),
        explode(lit([item_type.lower() for item_type in ITEM_TYPES])).alias(
            "item_type"
        ),
    )
    return (
        forecast_grid.join(daily_counts, ["item_type", "offset"], "left")
        .join(baselines, "item_type", "left")
        .select(
            date_add(lit(start), "offset").alias("on_date"),
            "item_type",
            zeroifnull("actual_loans").alias("actual_loans"),
            forecast.alias("forecast_loans"),
        )
    )


def _sum_loans_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("actual_loans"))))


def _sum_loans_in_range(start: int, end: int) -> Column:
    return _sum_loans_where(col("offset").between(start, end - 1))


def _estimate_seasonal_factors(
    history: DataFrame, days: int
) -> tuple[list[float], float]:
    """Return seven day-of-week factors, ordered from the start date, and the seasonal factor."""
    offset = col("offset")
    year_offsets = [
        -_SEASONAL_PERIOD_DAYS * years for years in range(1, _YEARS_COMPARED + 1)
    ]
    min_offset, weekday_totals, totals_by_year = history.agg(
        zeroifnull(F.min(offset)),
        array(
            *[
                _sum_loans_where(
                    (offset >= -_SEASONAL_PERIOD_DAYS) & (pmod(offset, 7) == n)
                )
                for n in range(7)
            ]
        ),
        array(
            *[
                array(
                    _sum_loans_in_range(start - _BASELINE_DAYS, start),
                    _sum_loans_in_range(start, start + days),
                )
                for start in year_offsets
            ]
        ),
    ).first()
    covered_totals = [
        totals
        for start, totals in zip(year_offsets, totals_by_year)
        if start - _BASELINE_DAYS >= min_offset
    ]
    expected = (
        sum(baseline_total for baseline_total, _ in covered_totals)
        * days
        / _BASELINE_DAYS
    )
    observed = sum(horizon_total for _, horizon_total in covered_totals)
    return (
        [7 * (total + 1) / (sum(weekday_totals) + 7) for total in weekday_totals],
        (observed + _SEASON_PRIOR) / (expected + _SEASON_PRIOR),
    )


def run_forecast_daily_loans(
    spark: SparkSession, root: str, start: date = DEFAULT_START, days: int = 28
) -> DataFrame:
    """Forecast daily loans per item type (four weeks by default), alongside the actual counts."""
    return forecast_daily_loans(
        *load_tables(spark, root, "loans", "catalogue"), start, days
    )
