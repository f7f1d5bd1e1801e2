"""Maximum pairwise distance and geometric median for groups of geographic points.

Both operators deduplicate their input points first. Points come from the list of places, so the size of each
group is bounded by that list regardless of how many customers it contains.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct

from larder.functions.geo import (
    EARTH_RADIUS_KM,
    chord_distance_km,
    distance_km,
    to_cartesian_km,
)
from larder.operators.reshape import repartition_for_fan_out


def compute_max_spread(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``point_count`` and the maximum pairwise distance ``spread_km`` for groups with multiple distinct points.

    The distance from the outermost point to the point farthest from it gives a lower bound. A pair can only
    exceed it if their distances from the centroid sum to more, so only peripheral points need to be compared.
    """
    window = Window.partitionBy(*keys)
    centroid = struct(
        *[avg(col("at")[axis]).over(window).alias(axis) for axis in "xyz"]
    )
    candidates = (
        points.select(*keys, "point")
        .distinct()
        .withColumns(
            {"at": to_cartesian_km("point"), "point_count": count("*").over(window)}
        )
        .where(col("point_count") > 1)
        .withColumn("centre", centroid)
        .withColumn("radius", chord_distance_km("at", "centre"))
        .withColumns(
            {
                "outermost": max_by("at", "radius").over(window),
                "top": F.max("radius").over(window),
            }
        )
        .withColumn(
            "span", F.max(chord_distance_km("at", "outermost")).over(window) - 1e-6
        )
        .where(col("radius") + col("top") >= col("span"))
    )
    others = candidates.select(
        *keys, col("point").alias("other_point"), col("radius").alias("other_radius")
    )
    return (
        candidates.join(others, list(keys))
        .where(col("radius") + col("other_radius") >= col("span"))
        .groupBy(*keys, "point_count")
        .agg(F.max(distance_km("point", "other_point")).alias("spread_km"))
    )


def compute_geometric_medians(
    points: DataFrame, key: str, rel_tol: float = 0.002, abs_tol_km: float = 0.005
) -> DataFrame:
    """Find the location that minimizes the mean great-circle distance to each group's points.

    Returns ``weight`` (the row count), ``best_lat``, ``best_long`` and ``mean_km``. The mean is taken over rows
    and is optimal to within the relative tolerance ``rel_tol`` plus the absolute tolerance ``abs_tol_km``.

    The mean distance can have several local minima on a sphere, so the search uses branch and bound. The mean
    is 1-Lipschitz in the location, which gives each box a lower bound. Boxes that cannot improve on the best
    result are pruned, and the rest are split into quadrants.
    """

    def find_median(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["weight", "lat", "lon"])
        lat = np.radians(pdf["lat"].to_numpy())
        lon = np.radians(pdf["lon"].to_numpy())
        weights = pdf["weight"].to_numpy() / pdf["weight"].sum()

        def mean_distance_km(candidates: np.ndarray) -> np.ndarray:
            candidate_lat = candidates[:, :1]
            candidate_lon = candidates[:, 1:]
            lon_term = (
                np.cos(candidate_lat)
                * np.cos(lat)
                * np.sin((lon - candidate_lon) / 2) ** 2
            )
            haversine = np.clip(np.sin((lat - candidate_lat) / 2) ** 2 + lon_term, 0, 1)
            return (
                2
                * EARTH_RADIUS_KM
                * (np.arcsin(np.sqrt(haversine)) * weights).sum(axis=1)
            )

        best_point = np.array([lat[-1], lon[-1]])
        best_mean = mean_distance_km(best_point[None])[0]
        boxes = np.radians([[0.0, -90.0], [0.0, 90.0]])
        half_side = np.pi / 2
        quadrant_offsets = np.array([[-1, -1], [-1, 1], [1, -1], [1, 1]])
        while len(boxes):
            chunks = np.array_split(boxes, 1 + len(boxes) * len(lat) // 1_000_000)
            means = np.concatenate([mean_distance_km(chunk) for chunk in chunks])
            if means.min() < best_mean:
                best_point = boxes[means.argmin()]
                best_mean = means.min()
            lower_bounds = np.maximum(
                means - np.sqrt(2) * half_side * EARTH_RADIUS_KM, 0
            )
            candidate_boxes = boxes[
                lower_bounds * (1 + rel_tol) + abs_tol_km < best_mean
            ]
            half_side /= 2
            boxes = (candidate_boxes[:, None] + half_side * quadrant_offsets).reshape(
                -1, 2
            )
        return pd.DataFrame(
            [
                (
                    pdf[key].iloc[0],
                    pdf["weight"].sum(),
                    *np.degrees(best_point),
                    best_mean,
                )
            ]
        )

    key_type = points.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, weight bigint, best_lat double, best_long double, mean_km double"
    weighted_points = points.groupBy(key, "point.lat", "point.lon").agg(
        count("*").alias("weight")
    )
    return (
        repartition_for_fan_out(weighted_points, key)
        .groupBy(key)
        .applyInPandas(find_median, schema)
    )
