from collections import Counter
from statistics import fmean

from blotter.llm.corpus import read_corpus_table
from blotter.llm.quality import LINE_RULES, QualityRules, clean_lines
from blotter.llm.queries import line_quality
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support.compare import rows

STATS_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_stats(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    texts = [
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx\r",
        "<#> 5% | $",
        make_prose(1, 2000) * 2,
    ]
    texts += [
        f"{passage} {passage} " + " ".join(f"u{i}" for i in range(n_unique))
        for n_unique in (29, 30)
    ]
    docs = [*enumerate(texts), *make_edge_case_documents()]
    scored_df = clean_lines(make_documents_df(spark, docs))
    assert Counter(rows(scored_df, *STATS_COLUMNS)) == Counter(
        (doc_id, *reference_stats(text or "")) for doc_id, text in docs
    )
    assert rows(scored_df.filter("base_failed").select("kept").distinct()) == [(False,)]
    assert_extra_columns_preserved(scored_df, "kept")


def test_failing_lines_are_removed_and_counted_under_first_failed_rule(spark):
    failed_rule_by_line = {
        "Home | News | Privacy policy.": "navigation",
        "« Read more": "navigation",
        "© 2020 Somebody. All rights reserved.": "boilerplate",
        "Please enable JavaScript": "boilerplate",
        "a line in which no sentence ends": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        'She said: "Go home."': None,
        "A paragraph that breaks off. Like this": None,
        "The privacy policy " + "is discussed at length and " * 10 + "rejected.": None,
        "これは文です。": None,
        " ": None,
    }
    scored_df = clean_lines(
        make_documents_df(
            spark,
            [
                (doc_id, f"{line}\n{make_prose(0)}")
                for doc_id, line in enumerate(failed_rule_by_line)
            ],
        )
    )
    assert rows(
        scored_df,
        "doc_id",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "clean_text",
        "kept",
    ) == [
        (
            doc_id,
            *(int(rule == failed_rule) for rule in LINE_RULES),
            make_prose(0) if failed_rule else f"{line}\n{make_prose(0)}",
            True,
        )
        for doc_id, (line, failed_rule) in enumerate(failed_rule_by_line.items())
    ]


def test_document_is_rejected_only_when_removed_fraction_exceeds_threshold(spark):
    scored_df = clean_lines(
        make_documents_df(spark, [(1, "Fine..\njunk"), (2, "Fine.\njunk!x")]),
        QualityRules(min_words=1),
    )
    assert rows(scored_df, "doc_id", "lost_share", "kept") == [
        (1, 0.4, True),
        (2, 6 / 11, False),
    ]


def test_handles_empty_corpus_and_plan_has_no_shuffle_or_python_udf(
    spark, small_dir, capsys
):
    assert rows(clean_lines(make_documents_df(spark, []))) == []
    line_quality(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_query_matches_reference_sql(spark, small_dir, defined_rows):
    assert rows(line_quality(spark, small_dir), *STATS_COLUMNS) == defined_rows(
        "text_statistics"
    )


def test_filter_decisions_agree_with_quality_labels(spark, sample_dir):
    scored_df = line_quality(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    decisions = rows(scored_df.filter("NOT base_failed"), "quality", "kept")
    assert fmean(is_kept for quality, is_kept in decisions if quality) > 0.98
    assert fmean(is_kept for quality, is_kept in decisions if not quality) < 0.1
