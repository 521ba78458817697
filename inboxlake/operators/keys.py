"""Key-set joins used by incremental refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def semi_join_keys(df: DataFrame, key: str, delta: DataFrame, delta_key: str) -> DataFrame:
    """Rows of ``df`` whose key is in ``delta``.

    Repeated rows of ``df`` are kept; repeated keys in ``delta`` do not
    multiply rows (a left semi join).
    """
    return df.join(delta.select(delta[delta_key].alias(key)), key, "left_semi")


def distinct_semi_join(df: DataFrame, key: str, delta: DataFrame, delta_key: str) -> DataFrame:
    """Distinct rows of ``df`` whose key is in ``delta``; the filter runs before the distinct."""
    return semi_join_keys(df, key, delta, delta_key).distinct()
