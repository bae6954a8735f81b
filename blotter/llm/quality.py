"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All logic uses per-row column expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.corpus import add_struct_fields, let, index_range, text_or_empty

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share this",
    "startseite",
    "weiterlesen",
    "accueil",
    "lire la suite",
    "inicio",
    "leer más",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
)

# Java's \s matches the space and the characters 0x09 to 0x0D.
_SYMBOL_REGEX = r"[#*$%&|<>]"
_PUNCTUATION_REGEX = r"[#*$%&|<>!?~^=_»›·•/]"
_SEPARATOR_REGEX = r"\s[|>»›·•/](?!\S)"
_PUNCTUATION_RUN_REGEX = r"[#*$%&|<>!?~^=_]{2,}"
_SENTENCE_END_REGEX = r"""[.!?…।؟]["'”’»)\]]*+(?!\S)|[。！？]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # A line is navigation if it has two or more standalone separators and at least one per this many characters.
    chars_per_separator: int = 25
    # A line is over-punctuated with three or more runs like ``!!`` or ``###`` and at least one per this many characters.
    chars_per_pile: int = 40
    # Maximum length of a menu label or boilerplate line. Longer lines are treated as prose that mentions the phrase.
    notice_chars: int = 200
    # A document is rejected if its failed lines account for more than this fraction of its non-newline characters.
    max_loss: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply the quality rules to each line, then to each document. Words are split on ASCII whitespace. Adds:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
      ``n_repeat_words`` (words in trigrams that occur more than once), all computed on the original text.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``: removed lines, each counted under
      the first rule it fails. The punctuation rule fails lines with no sentence ending or too many punctuation runs.
    - ``clean_text``: the remaining lines, including blank ones, and ``lost_share``: the fraction of characters removed.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``rules.max_loss``.

    Rows are evaluated independently, regardless of ID. Null or empty text gets zero counts and is not kept.
    """
    text = text_or_empty()
    words = array_remove(split(text, r"\s"), "")
    lines = split(text, "\n")
    labeled_lines = transform(
        lines,
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    metrics_struct = struct(
        let(words, _word_metrics).alias("words"),
        let(labeled_lines, _line_metrics).alias("lines"),
        regexp_count(text, lit(_SYMBOL_REGEX)).alias("n_symbols"),
    )
    return add_struct_fields(
        docs, let(metrics_struct, lambda metrics: _quality_result(metrics, rules))
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it fails none."""

    def build_alternation(phrases: tuple[str, ...]) -> str:
        return "|".join(map(re.escape, phrases))

    def has_dense_matches(
        pattern: str, min_matches: int, chars_per_match: int
    ) -> Column:
        return regexp_count(line, lit(pattern)) >= greatest(
            lit(min_matches), length(line) / chars_per_match
        )

    def evaluate_rules(flags: Column) -> Column:
        is_menu = flags["is_short"] & line.rlike(
            rf"(?iu)^\W*+(?:{build_alternation(MENU_LABELS)})\W*+$"
        )
        is_nav_bar = flags["has_marks"] & has_dense_matches(
            _SEPARATOR_REGEX, 2, rules.chars_per_separator
        )
        is_boilerplate = flags["is_short"] & line.rlike(
            rf"(?iu)(?<!\w)(?:{build_alternation(BOILERPLATE_PHRASES)})"
        )
        is_over_punctuated = flags["has_marks"] & has_dense_matches(
            _PUNCTUATION_RUN_REGEX, 3, rules.chars_per_pile
        )
        has_sentence_end = line.endswith(".") | line.rlike(_SENTENCE_END_REGEX)
        return (
            when(is_menu | is_nav_bar, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_over_punctuated | ~has_sentence_end, "punctuation")
        )

    flags = struct(
        (length(line) <= rules.notice_chars).alias("is_short"),
        line.rlike(_PUNCTUATION_REGEX).alias("has_marks"),
    )
    return when(line.rlike(r"\S"), let(flags, evaluate_rules))


def _line_metrics(judged: Column) -> Column:
    def filter_by_rule(rule: str | None) -> Column:
        return F.filter(judged, lambda entry: entry["rule"].eqNullSafe(rule))["line"]

    def count_chars(lines: Column) -> Column:
        return length(array_join(lines, ""))

    non_blank_lines = F.filter(judged["line"], lambda line: line.rlike(r"\S"))
    failed_lines = F.filter(judged, lambda entry: entry["rule"].isNotNull())["line"]
    return struct(
        let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ).alias("n_dup_lines"),
        *(size(filter_by_rule(rule)).alias(rule) for rule in LINE_RULES),
        zeroifnull(
            try_divide(count_chars(failed_lines), count_chars(judged["line"]))
        ).alias("lost_share"),
        array_join(filter_by_rule(None), "\n").alias("clean_text"),
    )


def _word_metrics(words: Column) -> Column:
    trigram_hashes = transform(
        index_range(size(words) - 2),
        lambda i: xxhash64(words[i], words[i + 1], words[i + 2]),
    )
    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        let(trigram_hashes, _count_repeated_words).alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, keeping the cost near linear in text length."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    sorted_windows = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(sort_array(let(sorted_windows, find_duplicate_starts)), count_covered_words)
    )


def _quality_result(metrics: Column, rules: QualityRules) -> Column:
    word_metrics = metrics["words"]
    line_metrics = metrics["lines"]
    n_words = word_metrics["n_words"].cast("long")
    n_repeat_words = word_metrics["n_repeat_words"].cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return struct(
        n_words.alias("n_words"),
        word_metrics["word_chars"].cast("long").alias("word_chars"),
        metrics["n_symbols"].cast("long").alias("n_symbols"),
        line_metrics["n_dup_lines"].cast("long").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (line_metrics["lost_share"] <= rules.max_loss)).alias("kept"),
        *(
            line_metrics[rule].cast("long").alias(f"n_{rule}_lines")
            for rule in LINE_RULES
        ),
        line_metrics["lost_share"].alias("lost_share"),
        line_metrics["clean_text"].alias("clean_text"),
    )
