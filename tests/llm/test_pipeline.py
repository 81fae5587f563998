"""Tests for the pipeline that turns documents into a training mix. All documents are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import with_conflicting_columns
from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = "which river runs through the oldest town in the north"


def random_text(rng, n_words):
    return " ".join("".join(rng.choices("aeioustrn", k=6)) for _ in range(n_words))


def write_data_dir(spark, path, rows):
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{path}/documents.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(16)
    prefix = random_text(rng, 200)
    shared_passage = random_text(rng, 60)
    unique_text = random_text(rng, 252)
    texts = {
        1: f"{prefix} {shared_passage}",
        2: f"{prefix} {shared_passage} again",
        3: f"{shared_passage} {unique_text}",
        4: f"{random_text(rng, 99)} {QUESTION}",
        5: "12345 !",
        6: None,
        7: shared_passage,
    }
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [(doc_id, text, "xx", "web", None) for doc_id, text in texts.items()],
    )
    result = corpus_pipeline.run_pipeline(spark, data_dir)
    assert result.columns == [
        *spark.read.parquet(f"{data_dir}/documents.parquet").columns,
        "epoch",
        "shard",
    ]
    actual = sorted(
        (row.doc_id, row.text, row.n_chars, row.score) for row in result.collect()
    )
    assert actual == [
        (1, texts[1], len(texts[1]), "extra"),
        (3, unique_text, len(unique_text), "extra"),
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage):
    long_text = random_text(random.Random(17), 128_000)
    rows = [
        (None,) * 5,
        (1, "", "xx", "a", 0),
        (None, "no id", None, "a", 5),
        (3, long_text, "xx", None, None),
    ]
    data_dir = write_data_dir(
        spark, tmp_path, [*rows, *[(2, long_text[-700:], "xx", "a", 700)] * 2]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = stage(spark, docs, data_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert {row.doc_id for row in result.collect()} >= {2, 3}


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_dir(spark, tmp_path, [])
        ).collect()
        == []
    )
