"""District report metrics: a total count and the rates of four incident categories.

The metrics are stored as five counters that are additive across days, files and micro-batches, and are
converted to percentages only in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    try_divide,
    when,
)

from blotter.functions.clock import format_window_bound
from blotter.functions.labels import is_index_offense, is_narcotics

TOTAL_COLUMN = "total_crimes"

# One (counter column, percentage column, report label) tuple per rate.
_RATE_METRICS = (
    ("arrests", "pct_arrests", "percentageArrests"),
    ("domestic_crimes", "pct_domestic", "percentageDomestic"),
    ("index_crimes", "pct_index", "percentageFBI"),
    ("narcotics_crimes", "pct_narcotics", "percentageNarcotics"),
)
_TOTAL_REPORT_LABEL = "totalCrimes"

COUNTER_COLUMNS = (TOTAL_COLUMN, *(counter for counter, _, _ in _RATE_METRICS))
COUNTER_SCHEMA = ", ".join(f"{counter} bigint" for counter in COUNTER_COLUMNS)
RATE_SCHEMA = ", ".join(
    [f"{TOTAL_COLUMN} bigint", *(f"{rate} double" for _, rate, _ in _RATE_METRICS)]
)

# Incident columns needed to derive the counters and the district key.
METRIC_INPUT_COLUMNS = (
    "occurred_at",
    "district",
    "iucr",
    "primary_type",
    "arrest",
    "domestic",
)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals, or 0 if the total is 0.

    ``round(count / total * 100, 2)`` is not equivalent: it returns 14.37 for 23 out of 160.
    """
    return floor(coalesce(try_divide(count, total), lit(0.0)) * 10000 + 0.5) / 100


def rate_conditions() -> dict[str, Column]:
    """Map each percentage column to the predicate for the incidents it counts. Requires an ``index_code`` column."""
    conditions = (col("arrest"), col("domestic"), is_index_offense(), is_narcotics())
    return {
        rate: condition
        for (_, rate, _), condition in zip(_RATE_METRICS, conditions, strict=True)
    }


def incident_counters() -> dict[str, Column]:
    """Map each counter to a per-incident 0/1 indicator. Nulls count only toward the total."""
    conditions = (lit(True), *rate_conditions().values())
    return {
        counter: when(condition, 1).otherwise(0).cast("bigint")
        for counter, condition in zip(COUNTER_COLUMNS, conditions, strict=True)
    }


def count_incidents() -> list[Column]:
    """Return aggregate expressions that compute the counters from incident rows."""
    return [
        F.sum(indicator).alias(counter)
        for counter, indicator in incident_counters().items()
    ]


def sum_counters() -> list[Column]:
    """Return aggregate expressions that roll up the counters to a coarser grain."""
    return [F.sum(counter).alias(counter) for counter in COUNTER_COLUMNS]


def rate_columns() -> list[Column]:
    """Return the total and the four percentage columns derived from the counters."""
    total = col(TOTAL_COLUMN)
    return [
        total,
        *(
            percentage(col(counter), total).alias(rate)
            for counter, rate, _ in _RATE_METRICS
        ),
    ]


def format_report_line(key_col: str = "district") -> Column:
    """Format a window's rates as ``[START : END] KEY : totalCrimes=12, percentageArrests=8.33, ...``."""
    fields = [
        (_TOTAL_REPORT_LABEL, TOTAL_COLUMN),
        *((label, rate) for _, rate, label in _RATE_METRICS),
    ]
    return concat(
        lit("["),
        format_window_bound(col("window_start")),
        lit(" : "),
        format_window_bound(col("window_end")),
        lit("] "),
        coalesce(col(key_col), lit("null")),
        lit(" : "),
        concat_ws(
            ", ",
            *(
                concat(lit(f"{label}="), col(column).cast("string"))
                for label, column in fields
            ),
        ),
    )
