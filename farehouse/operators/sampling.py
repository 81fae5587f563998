"""Sampling utilities for any DataFrame."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.text import random_hex_id
from farehouse.operators.skew import skew_join, with_row_number

FRACTION = 0.1
SEED = 123


def sample_rows(
    rows: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``. Reproducible given the same seed and input files."""
    return rows.sample(fraction=fraction, seed=seed)


def with_uuid(rows: DataFrame, name: str = "uuid") -> DataFrame:
    """Add a random ID to each row. Materialize the result if the IDs must be stable."""
    return rows.withColumn(name, random_hex_id())


def keyed_sample(
    rows: DataFrame, key: str, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample by the MD5 hash of seed and key, added as ``tag``. Independent of partitioning and other rows."""
    hashed = rows.withColumn(
        "tag", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    )
    return hashed.filter(
        F.conv(F.substring("tag", 1, 8), 16, 10).cast("bigint") < fraction * 16**8
    )


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    key: str,
    fraction: float = FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, with a ``weight`` that sums to the stratum size.

    Each row is scored by a seeded hash of its unique ``key``, and the lowest scores are selected. If enough
    rows in a stratum score below twice the fraction to fill its sample, only those rows are sorted.
    """
    ratio = Fraction(str(fraction))
    stratum_size = F.col("_size")
    sample_size = F.ceil(F.col("_size") * ratio.numerator / ratio.denominator)
    scored = rows.withColumn("_lot", F.xxhash64(F.lit(seed), key) / float(2**64) + 0.5)
    is_below_cutoff = F.col("_lot") < 2 * fraction
    sizes = scored.groupBy(*strata).agg(
        F.count("*").alias("_size"), F.count_if(is_below_cutoff).alias("_n_likely")
    )

    # Join on a struct so that strata with null key values also match.
    join_key = {"_stratum": F.struct(*strata)}
    rows_with_sizes = skew_join(
        scored.withColumns(join_key),
        sizes.withColumns(join_key).drop(*strata),
        "_stratum",
    )
    candidates = rows_with_sizes.filter(
        is_below_cutoff | (F.col("_n_likely") < sample_size)
    )
    ranked = with_row_number(candidates, strata, ["_lot", key], "_draw", sized_by=rows)
    return ranked.filter(F.col("_draw") <= sample_size).select(
        *rows.columns, (stratum_size / sample_size).alias("weight")
    )
