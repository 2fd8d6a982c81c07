"""Tests that each corpus pipeline stage processes the previous stage's output."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendscope.llm.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, read_stored_rows
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    return [spark.read.parquet(str(path)) for path in sorted(output_dir.iterdir())]


def write_inputs(frame, data_dir, docs, benchmark_text):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    frame([], "doc_id long, quality int, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    frame([(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_removes_low_quality_duplicate_and_contaminated_documents(
    spark, tiny_dir, tmp_path
):
    *stages, packed = run_stages(spark, tiny_dir, tmp_path)
    docs = read_table(spark, tiny_dir, "documents")
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    texts = [
        dict(stage.select("doc_id", "text").collect()) for stage in (docs, *stages)
    ]
    raw, filtered, deduplicated, trimmed, decontaminated = texts
    assert raw.items() > filtered.items() > deduplicated.items()
    assert (
        deduplicated.keys() >= trimmed.keys()
        and trimmed.items() > decontaminated.items()
    )
    assert len(set(deduplicated.values())) == len(deduplicated)
    items = read_stored_rows(tiny_dir, "benchmark", "text")
    assert not any(
        item in text for (item,) in items for text in decontaminated.values()
    )
    assert {row.doc_id for row in packed.select("doc_id").collect()} == set(
        decontaminated
    )


def test_each_stage_handles_edge_case_rows(spark, frame, tmp_path):
    story = random_text(20_000, "story")
    notice = random_text(60, "notice")
    item = random_text(20, "item")
    texts = {
        10: story,
        11: f"{story} end",
        12: f"{random_text(99, 12)} {notice}",
        13: notice,
        14: item,
    }
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *texts.items(), (10, story)]
    docs = frame([(*row, None, None, -1) for row in rows], DOCUMENTS_SCHEMA)
    conflicting_columns = [
        "kept",
        "row",
        "n_removed",
        "text_hash",
        "length",
        "shard",
        "a.b",
    ]
    write_inputs(
        frame,
        tmp_path,
        docs.select("*", *(F.lit(0).alias(name) for name in conflicting_columns)),
        item,
    )

    *stages, packed = run_stages(spark, tmp_path, tmp_path / "out")
    assert all(stage.columns == docs.columns + conflicting_columns for stage in stages)
    assert [len(rows) - stage.count() for stage in stages] == [0, 2, 3, 4]
    trimmed_text = f"{random_text(99, 12)} "
    expected = [(*row, -1) for row in rows[: len(EDGE_CASE_TEXTS) + 2]] + [
        (12, trimmed_text, len(trimmed_text))
    ]
    assert_same_rows(stages[-1].select("doc_id", "text", "n_chars"), expected)
    assert packed.filter("start = 0").count() == len(expected)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, frame, tiny_dir, stage):
    assert stage(spark, frame([], DOCUMENTS_SCHEMA), tiny_dir).collect() == []
