import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from blotter.workspace import materialize
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    make_sentence,
)
from tests.support.compare import rows
from tests.support.records import make_df


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, make_sentence("question", 25))]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs = [
        (1, f"Home | News | Contact\n{make_prose(1)}"),
        (2, make_prose(2).replace(" ", " | ")),
        (3, make_prose(1)),
        (4, f"{make_prose(1, 3)}\n{make_prose(4)}"),
        (5, make_prose(1).replace("\n", " ")),
        (6, f"{make_prose(6)} {make_sentence('question', 25)}"),
    ]
    docs_df = make_documents_df(spark, docs + make_edge_case_documents()).selectExpr(
        "*", "string(null) AS lang", "0L AS n_chars"
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        assert docs_df.filter(col("n_chars") != length("text")).isEmpty()
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in rows(docs_df.filter("doc_id < 905"), "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 904, 904],
        [1, 4, 5, 6, 904, 904],
        [1, 4, 6, 904],
        [1, 4, 904],
    ]
    assert rows(docs_df.filter("doc_id < 5"), "doc_id", "text") == [
        (1, make_prose(1)),
        (4, make_prose(4)),
    ]
    assert_extra_columns_preserved(docs_df)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir)) == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    docs = [
        (1, make_prose(1)),
        (2, make_prose(1)),
        (3, "short"),
        (4, f"{make_prose(4)} {make_sentence('question', 25)}"),
    ]
    make_documents_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    output_dir = f"{data_dir}/output"
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in stages]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError, match="made-up failure"):
        corpus_pipeline.main([data_dir, output_dir])
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([data_dir, output_dir])

    assert rows(
        spark.read.parquet(f"{output_dir}/sequences"), "doc_ids", "offsets"
    ) == [([1], [0])]
    funnel_stats = rows(
        corpus_pipeline.compute_funnel_stats(spark, data_dir, output_dir)
    )
    assert [n_docs for _, _, n_docs, _ in funnel_stats] == [4, 3, 2, 2, 1]
    assert funnel_stats[-1] == (
        4,
        "benchmark_decontamination",
        1,
        len(make_prose(1).encode()),
    )
