"""Substring search over lines of text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_containing(lines: DataFrame, substring: str) -> DataFrame:
    """Return the lines that contain ``substring`` (case-sensitive)."""
    return lines.filter(F.col("value").contains(substring))


def count_matching_lines(lines: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Count the lines containing each substring in a single pass."""
    counts = [
        F.struct(
            F.lit(substring).alias("needle"),
            F.count_if(F.col("value").contains(substring)).alias("n_lines"),
        )
        for substring in dict.fromkeys(substrings)
    ]
    return lines.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
