"""Row sampling, key-based sampling and repartitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import quote_identifier

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
SAMPLE_PARTITIONS = 200


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sample fraction must lie between 0 and 1, not {fraction}"
        )


def sample_rows(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each row independently with probability ``fraction``. Reproducible for the same files and settings."""
    _validate_fraction(fraction)
    return df.sample(fraction=float(fraction), seed=seed)


def is_sampled(
    key_col: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> Column:
    """Return a predicate that selects a ``fraction`` of keys by MD5 hash, so it is reproducible across engines."""
    _validate_fraction(fraction)
    digest = f"md5(concat('{seed:d}:', coalesce(cast({quote_identifier(key_col)} AS string), '')))"
    return F.expr(f"bigint(conv(left({digest}, 8), 16, 10))") < fraction * 2**32


def sample_by_key(
    df: DataFrame,
    key_col: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return all rows for a ``fraction`` of the keys, independent of row order and file layout."""
    return df.where(is_sampled(key_col, fraction, seed))


def repartition_evenly(
    df: DataFrame, num_partitions: int = SAMPLE_PARTITIONS
) -> DataFrame:
    """Distribute rows round-robin across ``num_partitions`` partitions."""
    if num_partitions < 1:
        raise ValueError(f"at least one slice is needed, not {num_partitions}")
    return df.repartition(num_partitions)
