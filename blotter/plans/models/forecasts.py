"""Forecast incident counts for the period starting at a cutoff date, alongside the actual counts.

Forecasts are top-down. Seasonality and weekday effects are estimated citywide, where the counts are large.
Each district or block is allocated its long-run share of the total, unless its last period deviates
significantly from that share. No estimate uses incidents on or after the cutoff.

All earlier days are used for training, each weighted to the rolling median of its weekday. The day's counts set the
area shares and the median sets the citywide level, so neither bulk entries nor outlier dates dominate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    date_diff,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from blotter.functions.clock import truncate_to_day
from blotter.operators.joins import join_lookup
from blotter.plans.trends.districts import compute_daily_counts
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint

_HALF_LIFE_DAYS = 365
# Weights are decimals, so that their sums do not depend on the order of addition.
_WEIGHT_TYPE = "decimal(13, 12)"
# Seasonality is estimated from the same weeks of the last five years.
_SEASON_LAGS = [52 * 7 * years for years in range(1, 6)]
# A day's level is the median of the same weekday within this many days on either side.
_LEVEL_DAYS = 14
# Caps the weight of each incident on sparsely recorded days.
_MAX_WEIGHT = 2
# The last period starts to override the long-run share when they are this many standard deviations apart.
_NOISE_STDDEVS = 2


def _compute_day_weights(counts: DataFrame, cutoff: date) -> DataFrame:
    """Return citywide ``incidents`` per day before the cutoff, with ``typical`` and time-decayed ``faded`` weights."""
    by_day = counts.filter(col("incident_date") < cutoff).groupBy("incident_date")
    weekday_window = Window.partitionBy(F.weekday("incident_date")).orderBy(
        unix_date("incident_date")
    )
    rolling_median = percentile("incidents", 0.5).over(
        weekday_window.rangeBetween(-_LEVEL_DAYS, _LEVEL_DAYS)
    )
    base_weight = least(rolling_median / col("incidents"), lit(_MAX_WEIGHT))
    decay = F.pow(lit(0.5), date_diff(lit(cutoff), "incident_date") / _HALF_LIFE_DAYS)
    weights = {
        "typical": base_weight.cast(_WEIGHT_TYPE),
        "faded": (base_weight * decay).cast(_WEIGHT_TYPE),
    }
    return checkpoint(
        by_day.agg(F.sum("incidents").alias("incidents")).withColumns(weights)
    )


@dataclass(frozen=True)
class _HistoryAggregates:
    """Per-period aggregate expressions over ``incident_date``, ``incidents`` and the day weights."""

    cutoff: date
    period_days: int

    def age(self) -> Column:
        """Return the age in days at the cutoff, where the day before the cutoff is 1."""
        return date_diff(lit(self.cutoff), "incident_date")

    def observed(self, days_back: int) -> Column:
        """Sum the incidents in the period that starts ``days_back`` days before the cutoff."""
        return self._sum(self._in_period(days_back))

    def usual(self, days_back: int) -> Column:
        """Sum the same period as ``observed``, with each day weighted to its typical level."""
        return self._sum(self._in_period(days_back), col("typical")).cast("double")

    def weight(self, weekday: int | None = None) -> Column:
        """Sum the incidents before the cutoff with time-decayed weights, optionally for a single weekday."""
        on_weekday = (
            lit(True) if weekday is None else F.weekday("incident_date") == weekday
        )
        return self._sum(on_weekday, col("faded")).cast("double")

    def _in_period(self, days_back: int) -> Column:
        return self.age().between(days_back - self.period_days + 1, days_back)

    @staticmethod
    def _sum(condition: Column, factor: Column | int = 1) -> Column:
        return zeroifnull(F.sum(when(condition, col("incidents") * factor)))


@dataclass(frozen=True)
class _CityModel:
    """Citywide model: ``last_period`` incidents per unit of weight, the forecast ``total`` and weekday weights."""

    history: _HistoryAggregates
    last_period: float
    total: float
    weekdays: list[int]

    @classmethod
    def fit(cls, day_weights: DataFrame, cutoff: date, period_days: int) -> _CityModel:
        history = _HistoryAggregates(cutoff, period_days)

        def seasonal_factor(lag: int) -> Column:
            # Weight each year by its volume relative to the last period, so a sparse year gives a factor near 1.
            before = history.usual(lag + period_days)
            after = history.usual(lag)
            recent = history.usual(period_days)
            year_weight = F.pow(
                least(try_divide(2 * least(before, after), recent), lit(1.0)), 2
            )
            has_history = F.max(history.age()) >= lag + period_days
            return when(has_history, F.pow(try_divide(after, before), year_weight))

        last_total, last_period, seasonal_factors, weekday_weights = day_weights.agg(
            history.usual(period_days),
            zeroifnull(try_divide(history.usual(period_days), history.weight())),
            array_compact(array(*map(seasonal_factor, _SEASON_LAGS))),
            array(*(history.weight(weekday) + 1 for weekday in range(7))),
        ).first()
        return cls(
            history,
            last_period,
            last_total * median(seasonal_factors or [1.0]),
            weekday_weights,
        )

    def level(self) -> Column:
        """Return an aggregate that estimates an area's current incidents per period, smoothing out noise."""
        long_run = self.history.weight() * self.last_period
        recent = self.history.usual(self.history.period_days)
        # Variance-stabilizing transform: 2 * sqrt(count) has a standard deviation of about 1 for any mean.
        z_score = 2 * (sqrt(recent + 1) - sqrt(long_run + 1))
        shrinkage = 1 / greatest(lit(1.0), F.pow(z_score / _NOISE_STDDEVS, 2))
        return (shrinkage * long_run + (1 - shrinkage) * recent).alias("level")

    def shared_out(self, areas: DataFrame) -> DataFrame:
        """Replace each area's ``level`` with ``forecast``, its proportional share of the citywide total."""
        total_level = areas.agg(
            F.sum(col("level").cast("decimal(28, 9)")).cast("double")
        ).scalar()
        return areas.withColumn(
            "forecast", zeroifnull(try_divide("level", total_level)) * self.total
        ).drop("level")

    def day_shares(self) -> list[float]:
        """Return each day's share of the incidents in the forecast period."""
        days = (
            self.history.cutoff + timedelta(days=offset)
            for offset in range(self.history.period_days)
        )
        weights = [self.weekdays[day.weekday()] for day in days]
        return [weight / sum(weights) for weight in weights]


def forecast_districts(
    incidents: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` counts over the horizon for each district with earlier incidents."""
    daily_counts = checkpoint(
        compute_daily_counts(incidents.dropna(subset=["district"]))
    )
    day_weights = _compute_day_weights(daily_counts, cutoff)
    model = _CityModel.fit(day_weights, cutoff, horizon_days)
    by_district = join_lookup(
        daily_counts, day_weights.drop("incidents"), ["incident_date"], "inner"
    ).groupBy("district")
    forecasts = (
        model.shared_out(by_district.agg(model.level()))
        .select("*", posexplode(lit(model.day_shares())).alias("offset", "share"))
        .withColumn("incident_date", date_add(lit(cutoff), "offset"))
    )
    return forecasts.join(daily_counts, ["district", "incident_date"], "left").select(
        "district",
        "incident_date",
        zeroifnull("incidents").alias("actual"),
        (col("forecast") * col("share")).alias("forecast"),
    )


def forecast_district_daily_counts(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2022, 12, 4),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each district's daily incidents four weeks ahead."""
    return forecast_districts(
        read_table(spark, data_dir, "incidents"), cutoff, horizon_days
    )


def forecast_blocks(incidents: DataFrame, cutoff: date, quarter_days: int) -> DataFrame:
    """Return ``previous_quarter``, ``actual`` and ``forecast`` counts per block with incidents before the cutoff."""
    block_incidents = incidents.dropna(subset=["occurred_at", "block"]).select(
        "block",
        truncate_to_day("occurred_at").alias("incident_date"),
        lit(1).alias("incidents"),
    )
    day_weights = _compute_day_weights(block_incidents, cutoff)
    model = _CityModel.fit(day_weights, cutoff, quarter_days)
    return model.shared_out(
        join_lookup(block_incidents, day_weights.drop("incidents"), ["incident_date"])
        .groupBy("block")
        .agg(
            F.min("incident_date").alias("first_day"),
            model.history.observed(quarter_days).alias("previous_quarter"),
            model.history.observed(0).alias("actual"),
            model.level(),
        )
        .filter(col("first_day") < cutoff)
        .drop("first_day")
    )


def forecast_hot_blocks(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2022, 10, 1),
    quarter_days: int = 92,
) -> DataFrame:
    """Forecast each block's incidents for the next quarter to identify likely hot spots."""
    return forecast_blocks(
        read_table(spark, data_dir, "incidents"), cutoff, quarter_days
    )
