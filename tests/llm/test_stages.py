"""Tests for checkpointing and resuming pipeline stages. All documents are synthetic."""

import pytest

from farehouse.llm.stages import run_stages
from farehouse.sources import filesystem
from tests.llm.support import documents
from tests.support import Interrupted, inject_failure, collect_sorted_rows


@pytest.fixture
def folders(spark, tmp_path):
    documents(spark, [(doc_id, "text") for doc_id in range(4)]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data", f"{tmp_path}/work"


def make_filter_stages(calls, **conditions):
    """Build one filter stage per condition. Each stage appends its name to ``calls`` when it runs."""

    def make_stage(name):
        def stage(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(conditions[name])

        return stage

    return [(name, make_stage(name)) for name in conditions]


def test_restart_reruns_only_interrupted_stage(spark, folders, monkeypatch):
    calls = []
    stages = make_filter_stages(
        calls, first="doc_id > 0", second="doc_id < 3", third="false", fourth="true"
    )
    inject_failure(monkeypatch, filesystem, "write_note", call_no=2)
    with pytest.raises(Interrupted):
        run_stages(spark, stages, *folders)

    results = run_stages(spark, stages, *folders)
    assert [result.n_rows for result in results] == [3, 2, 0, 0]
    assert collect_sorted_rows(spark.read.parquet(results[1].folder), "doc_id") == [
        (1,),
        (2,),
    ]
    assert run_stages(spark, stages, *folders) == results
    assert calls == ["first", "second", "second", "third", "fourth"]


def test_rejects_checkpoint_built_from_different_input(spark, folders):
    stages = make_filter_stages([], first="doc_id > 0", second="doc_id < 3")
    run_stages(spark, stages[1:], *folders)
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, stages, *folders)
