"""Classifiers that train on incidents before a cutoff date and score the remaining incidents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    hour,
    isnotnull,
    lit,
    split,
    trim,
    upper,
)

from blotter.functions.clock import start_of_day
from blotter.functions.labels import is_index_offense, offense_type
from blotter.operators.classifier import TokenClassifier, value_token
from blotter.operators.joins import join_lookup
from blotter.sources.tables import read_table

TRAINING_CUTOFF = date(2022, 1, 1)


def arrest_probabilities(incidents: DataFrame, cutoff: date) -> DataFrame:
    """Predict arrest probability for incidents on or after ``cutoff`` from offense, location type, area and hour."""
    features = ["offense", "iucr", "place", "domestic", "district", "beat", "hour"]
    features_df = incidents.withColumns(
        {
            "offense": offense_type(),
            "place": upper("location_description"),
            "hour": hour("occurred_at"),
        }
    )
    is_before_cutoff = col("occurred_at") < start_of_day(cutoff)
    train_df = features_df.filter(is_before_cutoff & isnotnull("arrest"))
    classifier = TokenClassifier.fit(
        train_df, features, array(*map(value_token, features)), "arrest", shrinkage=8.0
    )
    scored = classifier.score(
        features_df.filter(~is_before_cutoff), "arrest_probability"
    )
    return scored.select("id", "arrest", "arrest_probability")


def predict_arrest(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train an arrest classifier on incidents before ``cutoff`` and score the later ones."""
    return arrest_probabilities(read_table(spark, data_dir, "incidents"), cutoff)


def index_probabilities(
    incidents: DataFrame, codes: DataFrame, cutoff: date
) -> DataFrame:
    """Score incidents with an unknown code, no date or a date on or after ``cutoff``, using only type and description.

    Descriptions are tokenized into clauses, which match known descriptions even with a note appended, and words,
    which generalize to unseen descriptions. ``is_index`` is the label from the code list, null for unknown codes.
    """
    description = upper(coalesce("description", lit("")))
    clauses = split(description, r"[;\r\n]+")
    words = split(description, r"[^\p{L}\p{N}]+")
    tokens = concat(array(value_token("offense")), clauses, words)
    labelled = join_lookup(
        incidents, codes.select("iucr", is_index_offense().alias("is_index")), ["iucr"]
    )
    labelled = labelled.withColumn("offense", trim(offense_type()))
    is_training = (
        isnotnull("is_index")
        & isnotnull("occurred_at")
        & (col("occurred_at") < start_of_day(cutoff))
    )
    classifier = TokenClassifier.fit(
        labelled.filter(is_training),
        ["offense", "description"],
        tokens,
        "is_index",
        shrinkage=0.1,
    )
    scored = classifier.score(labelled.filter(~is_training), "index_probability")
    return scored.select("id", "is_index", "index_probability")


def infer_index_offenses(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict from an offense's text whether it is an index offense, so that unknown codes need no default."""
    incidents = read_table(spark, data_dir, "incidents")
    return index_probabilities(
        incidents, read_table(spark, data_dir, "offense_codes"), cutoff
    )
