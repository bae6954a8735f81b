"""Synthetic documents and shared helpers for the LLM tests."""

import random

from pyspark.sql.functions import lit

from tests.support.records import make_df

SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' own columns, some only case-insensitively.
CONFLICTING_COLUMNS = [
    "key_id",
    "KEY_TEXT",
    "_key_id",
    "_decision",
    "_result",
    "_number",
    "row",
    "bounds",
    "count",
    "size",
    "id",
    "kind",
    "start",
    "shard",
    "digest",
    "draw",
    "toxic",
    "first",
    "kept",
    "score",
    "fingerprint",
    "contaminated",
]
# Column names that Spark misparses unless they are quoted.
SPECIAL_CHAR_COLUMNS = ["row.text", "back`tick", "two words"]


def make_words(seed, count, letters="abcdefghiklmnoprstuvé"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def make_sentence(seed, count=12):
    return " ".join(make_words(seed, count)).capitalize() + "."


def make_prose(seed, num_lines=8):
    return "\n".join(make_sentence(f"{seed}-{i}") for i in range(num_lines))


def make_edge_case_documents():
    """Return rows covering nulls, empty, blank, periodic and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (-5, None),
        (901, ""),
        (902, " \n\t\x0b\x0c\r"),
        (903, "one"),
        (904, make_prose("repeated row")),
        (904, make_prose("repeated row")),
        (905, make_prose("shared id") + "\nfirst"),
        (905, make_prose("shared id") + "\nsecond"),
        (None, make_prose("shared id") + "\nno id"),
        (None, None),
        (
            906,
            "ÀÉ İ\u00a0x \u2003 😀 日本語 e\u0301 \u0301 <|endoftext|>  It's\x00 12345 ΟΔΟΣ \x1c \n\n y  ",
        ),
        (907, "ab " * 300),
        (908, "The same line.\n" * 100),
        (909, "".join(make_words("one long word", 1000))),
        (910, "x" + " " * 1000 + "\n" * 1000 + "y"),
        (911, "日本語の文章。" * 100),
        (2**40, make_prose("very long", 3000)),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame with extra columns that test name collisions and quoting."""
    extra_cols = (
        lit(name).alias(name) for name in CONFLICTING_COLUMNS + SPECIAL_CHAR_COLUMNS
    )
    return (
        make_df(spark, SCHEMA, rows).repartition(3, "doc_id").select("*", *extra_cols)
    )


def rank(doc_id):
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def assert_extra_columns_preserved(result_df, *overwritten_cols):
    expected_cols = [
        name
        for name in CONFLICTING_COLUMNS + SPECIAL_CHAR_COLUMNS
        if name not in overwritten_cols
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(expected_cols) <= set(result_df.columns)
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in expected_cols)
    assert tuple(result_df.select(*quoted_cols).first()) == tuple(expected_cols)
