"""Arrest rates per beat, adjusted for each beat's offense mix.

Arrests are modelled as a rate per offense code times a factor per beat, and the two are fitted alternately
(iterative proportional fitting). The incidents are read once. The fit runs on their counts per (beat, code)
cell, which stay partitioned by code while only the beat factors move between executors. Even the most common
code has just one cell per beat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    try_divide,
    zeroifnull,
)

from blotter.operators.joins import can_broadcast
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint, computed_once

_CELLS_PER_PARTITION = 20_000
_ITERATIONS_PER_CHECKPOINT = 2


def fit_beat_factors(incidents: DataFrame, iterations: int) -> DataFrame:
    """Fit each beat's ``expected_arrests`` for its offense mix and its ``arrest_factor`` (observed / expected).

    Factors start at 1. Each iteration fits the code rates and then the beat factors; division by zero yields 0.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    counts = checkpoint(
        incidents.dropna(subset=["beat", "iucr", "arrest"])
        .groupBy("beat", "iucr")
        .agg(count("*").alias("incidents"), count_if("arrest").alias("arrests"))
    )
    partitioned = counts.repartition(
        counts.count() // _CELLS_PER_PARTITION + 1, "iucr"
    ).sortWithinPartitions("iucr")
    with computed_once(partitioned) as cells:
        return _fit_factors(cells, iterations)


def _fit_factors(cells: DataFrame, iterations: int) -> DataFrame:
    code_window = Window.partitionBy("iucr")
    exposure = F.sum(col("incidents") * col("arrest_factor")).over(code_window)
    expected = col("incidents") * _safe_divide(
        F.sum("arrests").over(code_window), exposure
    )
    sums = [
        F.sum(column).alias(column)
        for column in ("incidents", "arrests", "expected_arrests")
    ]
    factor = _safe_divide(col("arrests"), col("expected_arrests"))

    beats = cells.select("beat", lit(1.0).alias("arrest_factor")).distinct()
    should_broadcast = can_broadcast(beats)
    for iteration in range(1, iterations + 1):
        factors = beats.select("beat", "arrest_factor")
        beats = (
            cells.join(broadcast(factors) if should_broadcast else factors, "beat")
            .withColumn("expected_arrests", expected)
            .groupBy("beat")
            .agg(*sums)
            .withColumn("arrest_factor", factor)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            beats = checkpoint(beats)
    return beats


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def adjusted_beat_arrest_rates(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compare arrest rates across beats, controlling for offense mix."""
    return fit_beat_factors(read_table(spark, data_dir, "incidents"), iterations)
