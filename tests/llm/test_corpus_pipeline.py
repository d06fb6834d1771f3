import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from riskweave.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
)


def test_stages_remove_low_quality_and_duplicate_text_and_keep_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(1, 9)}
    unique_prefix = generate_text("opening", 80) + "!"
    dirty_texts = {
        20: "buy now " * 40,
        21: clean_texts[1].replace(" ", "  "),
        22: clean_texts[2] + " and more",
        23: unique_prefix + clean_texts[3][:400],
    }
    docs_df = make_documents_df(
        spark, [*clean_texts.items(), *dirty_texts.items(), *EDGE_CASE_ROWS]
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    expected = (
        clean_texts
        | dirty_texts
        | {doc_id: dict(EDGE_CASE_ROWS)[doc_id] for doc_id in (9004, 9005, 9006)}
    )
    output_warehouse = Warehouse(spark, tmp_path / "out")
    for stage, removed_id in [
        ("quality_rules", 20),
        ("exact_dedup", 21),
        ("near_dedup", 22),
    ]:
        del expected[removed_id]
        assert output_warehouse.read(stage).dtypes == docs_df.dtypes
        assert (
            dict(collect_sorted_tuples(output_warehouse.read(stage), "doc_id", "text"))
            == expected
        )
    expected[23] = unique_prefix
    assert collect_sorted_tuples(
        output_warehouse.read("suffix_dedup"), "doc_id", "text", "n_chars"
    ) == [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    assert collect_sorted_tuples(packed_df, "doc_id") == [
        (doc_id,) for doc_id in expected
    ]

    fail_on_rerun_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", fail_on_rerun_stages)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    ) == collect_sorted_tuples(packed_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
