"""Incident heat map built from the planar coordinates that follow the 15 columns of each export line."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, sequence, when

from blotter.functions.clock import floor_div
from blotter.functions.labels import has_text, is_digits
from blotter.sources.export import parse_valid_lines
from blotter.sources.tables import read_table

_AXES = ("x", "y")
# Densities are reported per square of 1000 by 1000 units.
_UNIT_AREA = 1_000_000


def count_incidents_by_point(lines: DataFrame) -> DataFrame:
    """Count ``incidents`` per ``x`` and ``y`` from each ID's last accepted line, skipping it if it lacks valid ones."""
    parsed = parse_valid_lines(lines, further_fields=_AXES).filter(has_text("id"))
    coords = {
        axis: when(is_digits(axis, 1, 9), col(axis).cast("long")) for axis in _AXES
    }
    latest_coords = (
        max_by(coord, "line_id").alias(axis) for axis, coord in coords.items()
    )
    return (
        parsed.groupBy("id")
        .agg(*latest_coords)
        .dropna()
        .groupBy(*_AXES)
        .agg(count("*").alias("incidents"))
    )


def kernel_density(points: DataFrame, spacing: int, radius: int) -> DataFrame:
    """For each grid point, count the ``incidents`` closer than ``radius`` and compute the quartic kernel ``density``.

    Each input point is exploded to its few nearby grid points, which avoids a join. A hot spot is a single input row.
    """
    if spacing < 1 or radius < 1:
        raise ValueError("spacing and radius must be positive")
    for axis in _AXES:
        grid_coords = sequence(
            floor_div(col(axis) - radius, spacing) * spacing,
            col(axis) + radius,
            lit(spacing),
        )
        points = points.withColumn(f"grid_{axis}", explode(grid_coords))
    dx, dy = (col(axis) - col(f"grid_{axis}") for axis in _AXES)
    kernel_term = radius**2 - dx * dx - dy * dy
    # Summing integers keeps the result independent of row order.
    weight = F.sum(
        kernel_term.cast("decimal(19,0)") * kernel_term * col("incidents")
    ).cast("double")
    density = weight * (_UNIT_AREA * 3 / (math.pi * radius**6))
    by_grid_point = points.filter(kernel_term > 0).groupBy("grid_x", "grid_y")
    return by_grid_point.agg(
        F.sum("incidents").alias("incidents"), density.alias("density")
    )


def incident_density_map(
    spark: SparkSession, data_dir: str, spacing: int = 250, radius: int = 500
) -> DataFrame:
    """Build a heat map of the export's incidents, showing hot spots that cross streets, beats and districts."""
    return kernel_density(
        count_incidents_by_point(read_table(spark, data_dir, "incident_lines")),
        spacing,
        radius,
    )
