"""A five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Extra columns pass through regardless of their names. The first stage drops
null and empty texts, but every stage accepts them, and empty input produces empty output.

To run as a resumable job: ``spark-submit corpus_pipeline.py DATA_DIR WORK_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import mixing
from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.jaccard_join import drop_near_duplicates
from farehouse.llm.language_id import fit_language_model, filter_by_language_score
from farehouse.llm.queries import read_corpus_table
from farehouse.llm.repeated_text import drop_repeats
from farehouse.llm.stages import run_stages
from farehouse.session import configure, get_session
from farehouse.sources.scratch import delete_materialized, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language labelled in the corpus makes up half the text."""
    configure(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    configure(spark)
    return drop_near_duplicates(docs)


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines and passages that appear earlier in the corpus, and drop documents left empty."""
    configure(spark)
    return _recompute_n_chars(drop_repeats(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain all or part of an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the cyclic weights 1, 2, 3, 1, ...; add ``epoch`` and ``shard``."""
    configure(spark)
    sizes = mixing.document_sizes(docs)
    return _recompute_n_chars(
        mixing.mixed_documents(
            docs, mixing.mix_sources(sizes, mixing.assign_cyclic_weights(sizes))
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run unfinished stages and print each stage's row count and output directory. The last holds the training mix."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir", help="where each stage's result is kept; name it again to resume"
    )
    args = parser.parse_args()
    for stage in run_stages(
        get_session("corpus-pipeline"), STAGES, args.data_dir, args.work_dir
    ):
        print(stage.name, stage.n_rows, stage.folder, sep="\t")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
