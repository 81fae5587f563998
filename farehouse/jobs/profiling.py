"""Basic data profiling for text and CSV files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from farehouse.operators import lines, sampling
from farehouse.sources.text_files import read_csv, read_lines

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Sample:
    """A stored sample with its row count and preview rows."""

    rows: DataFrame
    n_rows: int
    preview: list[Row]


def count_matching_lines(
    spark: SparkSession, path: str, substrings: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Count the lines containing each substring in the text files at ``path``."""
    return lines.count_matching_lines(read_lines(spark, path), substrings)


def sample_and_tag(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    fraction: float = sampling.FRACTION,
    seed: int = sampling.SEED,
) -> Sample:
    """Sample a CSV table, add a ``uuid`` column and write to a new directory; log the row count and a preview."""
    tagged_df = (
        read_csv(spark, csv_path)
        .transform(sampling.sample_rows, fraction, seed)
        .transform(sampling.with_uuid)
    )
    tagged_df.write.parquet(output_path)
    stored_df = spark.read.schema(tagged_df.schema).parquet(output_path)
    sample = Sample(stored_df, stored_df.count(), stored_df.take(PREVIEW_ROWS))
    log.info(
        "sampled %d rows, among them:\n%s",
        sample.n_rows,
        "\n".join(map(str, sample.preview)),
    )
    return sample
