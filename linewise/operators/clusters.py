"""Grouping rows into a few segments of similar numbers (k-means).

A bounded sample is grouped many times over from different starts, and the best
result is the start for all rows.  From then on every step is one aggregation:
each row joins its nearest centre, and centres move to the mean of their rows.
Only the centres pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import new_work_path


def standardized(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature shifted and scaled to mean 0 and standard deviation 1; constant ones become 0."""
    stats = rows.agg(*[f(c).alias(f"{name}_{c}") for c in features
                       for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first().asDict()

    def scaled(c: str) -> Column:
        spread = stats[f"spread_{c}"]
        # Rounding can leave a trace of spread in a constant column.
        if not spread or spread < 1e-12 * max(1.0, abs(stats[f"mean_{c}"])):
            return F.lit(0.0)
        return (F.col(c) - stats[f"mean_{c}"]) / spread

    return rows.withColumns({c: scaled(c) for c in features})


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None]) ** 2).sum(2)


def best_centres(points: np.ndarray, k: int, starts: int = 40, seed: int = 1) -> np.ndarray:
    """Centres of the best of ``starts`` groupings of ``points``; fewer than ``k`` if few points differ."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= k:
        return distinct
    random = np.random.default_rng(seed)
    best, least = distinct[:k], np.inf
    for _ in range(starts):
        centres = points[random.integers(len(points), size=1)]
        while len(centres) < k:
            away = _squares(points, centres).min(1)
            centres = np.vstack([centres, points[random.choice(len(points), p=away / away.sum())]])
        for _ in range(300):
            squares = _squares(points, centres)
            own = squares.argmin(1)
            sizes = np.bincount(own, minlength=k)
            moved = np.stack([np.bincount(own, points[:, f], k) for f in range(points.shape[1])], 1)
            moved = np.where(sizes[:, None] > 0, moved / np.maximum(sizes, 1)[:, None], centres)
            if np.allclose(moved, centres, atol=1e-12):
                break
            centres = moved
        if squares.min(1).sum() < least:
            best, least = centres, squares.min(1).sum()
    return best


def _nearest(features: Sequence[str], centres: np.ndarray) -> Column:
    """``square`` (of the distance) and ``segment`` of the nearest centre, the first of equally near ones."""
    def square(centre: np.ndarray) -> Column:
        total = F.lit(0.0)
        for c, at in zip(features, centre, strict=True):
            total = total + (F.col(c) - float(at)) * (F.col(c) - float(at))
        return total

    return F.array_min(F.array(*[F.struct(square(centre).alias("square"), F.lit(number).alias("segment"))
                                 for number, centre in enumerate(centres, 1)]))


def with_segments(rows: DataFrame, features: Sequence[str], k: int, sample: int = 20_000) -> DataFrame:
    """``rows`` plus ``segment``, from 1 to ``k``, grouping rows whose ``features`` are close.

    Features are finite numbers on a common scale.  A row belongs to the
    segment whose mean is nearest; rows with equal features share a segment,
    and with fewer than ``k`` distinct ones each has its own.  ``rows`` are
    stored in the shared work folder first, since every step reads them.  The
    first centres come from about ``sample`` rows.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "segments")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    points = rows.select(*features)
    share = min(1.0, sample / max(rows.count(), 1))
    chosen = points if share == 1.0 else points.sample(share, seed=1)
    centres = best_centres(chosen.toPandas().to_numpy(float).reshape(-1, len(features)), k)
    while len(centres):
        near = points.withColumn("near", _nearest(features, centres))
        found = near.groupBy("near.segment").agg(
            *[F.avg(c).alias(c) for c in features],
            F.max(F.struct("near.square", *features)).alias("farthest")).collect()
        moved = np.array([[row[c] for c in features] for row in sorted(found)])
        far = max(row.farthest for row in found)
        if len(moved) < k and far.square > 1e-18:
            # A segment is empty: it starts again at the row that fits its own worst.
            centres = np.vstack([moved, [far[c] for c in features]])
            continue
        apart = _squares(moved, moved)[~np.eye(len(moved), dtype=bool)].min(initial=np.inf)
        settled = len(moved) == len(centres) and ((moved - centres) ** 2).sum(1).max() <= 1e-8 * apart
        centres = moved
        if settled:
            break
    if not len(centres):
        return rows.withColumn("segment", F.lit(1))
    return rows.withColumn("segment", _nearest(features, centres)["segment"])
