"""Label encoding and a deterministic, seeded train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HAM = 0
SPAM = 1

HAM_LABEL = "ham"
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6

_HASH_RANGE = 2**32


def encode_label(label: Column, ham_label: str = HAM_LABEL) -> Column:
    """Encode an exact match of ``ham_label`` as 0 and anything else, including null, as 1."""
    return F.when(label == ham_label, HAM).otherwise(SPAM)


def draw(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Hash ``key`` and ``seed`` to a deterministic, uniformly distributed integer below 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_training(
    key: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return whether a row belongs to the training set.

    Unlike ``randomSplit``, the assignment is stable across partitionings and retries, and a
    larger ``train_fraction`` selects a superset of the rows of a smaller one.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}."
        )
    return draw(key, seed) / _HASH_RANGE < train_fraction


def split_name(
    key: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return the row's split, 'train' or 'test'."""
    return F.when(is_training(key, train_fraction, seed), "train").otherwise("test")
