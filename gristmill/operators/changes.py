"""Change feeds and re-delivered rows: folding versions into current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], version: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (later columns
    in a sequence break ties).

    A hash aggregate of ``max_by`` rather than a window: it combines map-side,
    so a key's versions meet in one small partial state and the shuffle moves
    at most one candidate per key and input partition.
    """
    keys = list(keys)
    versions = [version] if isinstance(version, str) else list(version)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(v) for v in versions]) if len(versions) > 1 else F.col(versions[0])
    folded = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return folded.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key where rows equal in ``keys`` are known to be copies."""
    return df.dropDuplicates(list(keys))


def current_rows_where(
    feed: DataFrame, keys: Sequence[str], version: str, predicate: Column
) -> DataFrame:
    """Current versions (see :func:`latest_by`) that satisfy ``predicate``.

    Only keys with some version matching the predicate can qualify, so those
    keys are found first with a pushed-down filter and the feed is semi-joined
    to them before folding: a narrow predicate folds a small slice of the feed
    instead of all of it.
    """
    keys = list(keys)
    candidates = feed.filter(predicate).select(*keys).distinct()
    slice_ = feed.join(candidates, keys, "left_semi")
    return latest_by(slice_, keys, version).filter(predicate)
