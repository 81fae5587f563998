"""Stage checkpointing for corpus pipelines, so that an interrupted job loses at most the stage in progress."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.queries import read_corpus_table
from farehouse.sources import filesystem
from farehouse.sources.scratch import shuffles_released

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A completed stage's input folder, Parquet output folder and output row count."""

    name: str
    input_folder: str
    folder: str
    n_rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> list[StageResult]:
    """Run the stages in order on the ``documents`` table in ``data_dir``, checkpointing each under ``work_dir``.

    Stages completed by an earlier run are skipped, so changed data needs a new ``work_dir``. A
    checkpoint built from a different input folder or different upstream stages raises ``ValueError``.
    Each attempt writes to its own folder and is committed only once a marker file references it.
    Nothing is overwritten or deleted. Empty input gives an empty table at every stage.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    input_folder = filesystem.qualify_path(spark, data_dir)
    results = []
    for name, stage in stages:
        stage_dir = filesystem.qualify_path(spark, f"{work_dir}/{name}")
        if marker := filesystem.read_text_file(spark, f"{stage_dir}/_finished"):
            result = StageResult(**json.loads(marker))
            if result.input_folder != input_folder:
                raise ValueError(
                    f"{stage_dir} was made from {result.input_folder}, not from {input_folder}"
                )
        else:
            attempt_dir = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
            output_df = stage(spark, docs, data_dir)
            with shuffles_released(spark):
                output_df.write.parquet(attempt_dir, compression="zstd")
            result = StageResult(
                name, input_folder, attempt_dir, spark.read.parquet(attempt_dir).count()
            )
            filesystem.write_note(
                spark, f"{stage_dir}/_finished", json.dumps(result._asdict())
            )
        results.append(result)
        docs = spark.read.parquet(result.folder)
        input_folder = result.folder
    return results
