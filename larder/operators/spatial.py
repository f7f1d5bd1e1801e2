"""Exact spatial joins, implemented as equi-joins on grid cells.

The grid divides 3D Cartesian space into cubic cells, so the poles and the antimeridian need no special
handling. Cells are twice as wide as the search radius: each site is replicated to the eight cells that
its radius can overlap, and each point only probes its own cell.

Points have a ``point`` column and sites have a ``site_point`` column. Both must have coordinates.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from larder.functions.geo import chord_distance_km, distance_km, to_cartesian_km
from larder.operators.ranking import top_per_group
from larder.operators.reshape import repartition_for_fan_out

# Distances are compared after rounding to 0.01 km, so the search radius is padded slightly.
ROUNDING_SLACK_KM = 0.02
# The radius doubles at each level of the nearest-site search. At the top level it exceeds the Earth's diameter.
FINEST_REACH_KM = 6.25
TOP_LEVEL = 11

_AXES = ("x", "y", "z")
_CELLS_PER_AXIS = 1 << 19


def _cell(
    position: Column, width: Column | float, level: Column | int = 0, shift: float = 0.0
) -> Column:
    """Return the id of the cell containing ``position``, after subtracting ``shift`` cell widths on each axis."""
    cell_id = lit(level).cast("long")
    for axis in _AXES:
        cell_id = cell_id * _CELLS_PER_AXIS + floor(position[axis] / width - shift)
    return cell_id


def _explode_to_grid_cells(
    sites: DataFrame, radius_km: Column | float, level: Column | int = 0
) -> DataFrame:
    """Explode each site into one row per ``_cell`` that may contain a point within ``radius_km`` of it."""
    offsets = [
        (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
        for x, y, z in product((0, 1), repeat=3)
    ]
    return (
        sites.withColumn("_site_at", to_cartesian_km("site_point"))
        .withColumn("_cell", _cell(col("_site_at"), 2 * radius_km, level, shift=0.5))
        .withColumn("_step", explode(lit(offsets)))
        .withColumn("_cell", col("_cell") + col("_step"))
        .drop("_step")
    )


def sites_within(points: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Join each point to the sites at most ``radius_km`` away, adding ``distance_km``."""
    search_radius = radius_km + ROUNDING_SLACK_KM
    return (
        repartition_for_fan_out(points, xxhash64("point"))
        .withColumn("_at", to_cartesian_km("point"))
        .withColumn("_cell", _cell(col("_at"), 2 * search_radius))
        .join(_explode_to_grid_cells(sites, search_radius), "_cell")
        .withColumn(
            "distance_km",
            when(
                chord_distance_km("_at", "_site_at") <= search_radius,
                distance_km("point", "site_point"),
            ),
        )
        .filter(col("distance_km") <= radius_km)
        .drop("_cell", "_at", "_site_at")
    )


def nearest_sites(
    points: DataFrame, keys: list[str], sites: DataFrame, site_id: str, k: int = 1
) -> DataFrame:
    """Return the ``k`` sites nearest to any point in each group, with no distance limit.

    A site with several rows counts once, at its minimum distance. Sites are ranked by rounded ``distance_km``
    and then by id, in the ``choice`` column. The search has two steps: a sample of nearby sites gives an upper
    bound on the distance to the ``k``-th nearest, and that bound selects the grid level to search.
    """
    level = col("_level")
    level_radius = FINEST_REACH_KM * F.pow(lit(2.0), level)
    all_levels = explode(sequence(lit(0), lit(TOP_LEVEL)))
    position = to_cartesian_km("point")
    point_cell = _cell(col("_at"), 2 * level_radius, level)

    # Among co-located sites, only the k with the lowest ids can be selected.
    rank_at_point = dense_rank().over(Window.partitionBy("site_point").orderBy(site_id))
    eligible_sites = sites.select(
        site_id, "site_point", rank_at_point.alias("_place")
    ).filter(col("_place") <= k)
    site_cells = _explode_to_grid_cells(
        eligible_sites.withColumn("_level", all_levels), level_radius, level
    )

    # The farthest sampled site in any cell containing a group's point bounds its search; otherwise search globally.
    max_distance = array_max(
        transform("_witnesses", lambda site_pos: chord_distance_km("_at", site_pos))
    )
    search_radius = least(
        F.min(max_distance) + ROUNDING_SLACK_KM, lit(FINEST_REACH_KM * 2**TOP_LEVEL - 1)
    )
    bounded_points = (
        repartition_for_fan_out(points, *keys)
        .withColumn("_at", position)
        .withColumn("_level", all_levels)
        .withColumn("_cell", point_cell)
        .join(_witnesses(site_cells, site_id, k), "_cell", "left")
        .groupBy(*keys, "point")
        .agg(search_radius.alias("_radius"))
        .withColumn("_radius", F.min("_radius").over(Window.partitionBy(*keys)))
    )
    search_level = greatest(ceil(log2(col("_radius") / FINEST_REACH_KM)), lit(0))
    candidates = (
        bounded_points.withColumns({"_at": position, "_level": search_level})
        .withColumn("_cell", point_cell)
        .join(site_cells, "_cell")
        .filter(chord_distance_km("_at", "_site_at") <= col("_radius"))
        .withColumn("distance_km", distance_km("point", "site_point"))
    )
    return closest_per_group(candidates, keys, site_id, k)


def _witnesses(site_cells: DataFrame, site_id: str, k: int) -> DataFrame:
    """Return the positions of ``k`` distinct sites for each cell that has at least ``k``."""
    cell_window = Window.partitionBy("_cell").orderBy(site_id)
    return (
        site_cells.withColumn("_place", dense_rank().over(cell_window))
        .filter(col("_place") <= k)
        .dropDuplicates(["_cell", site_id])
        .groupBy("_cell")
        .agg(collect_list("_site_at").alias("_witnesses"))
        .filter(size("_witnesses") == k)
    )


def closest_per_group(
    distances: DataFrame, keys: list[str], site_id: str, k: int = 1
) -> DataFrame:
    """Return the ``k`` distinct sites with the smallest ``distance_km`` per group, ranked in ``choice``.

    Null distances rank last, and ties are broken by lowest id.
    """
    if k > 1:
        distances = distances.groupBy(*keys, site_id).agg(
            F.min("distance_km").alias("distance_km")
        )
    order_by = [asc_nulls_last("distance_km"), site_id]
    return top_per_group(
        distances.select(*keys, site_id, "distance_km"), keys, order_by, k, "choice"
    )


def patch_id(point: Column | str, hop_km: float) -> Column:
    """Return the id of the point's patch: a grid cell in which any two points are within ``hop_km``."""
    return _cell(to_cartesian_km(point), hop_km / 2)


def linked_patches(points: DataFrame, hop_km: float) -> DataFrame:
    """Return the edges (``patch``, ``other_patch``) between patches that have points at most ``hop_km`` apart.

    These give the same connectivity as the full set of point-to-point edges. Each point is semi-joined only
    to nearby patches, where one match is enough, which avoids generating every pair in a dense cluster.
    """
    if not 0.1 <= hop_km <= 5000:
        raise ValueError("hop_km must lie between 0.1 and 5000")
    members = points.select(
        "point", patch_id("point", hop_km).alias("patch")
    ).distinct()
    other_members = members.select(
        col("point").alias("other_point"), col("patch").alias("member_of")
    )
    representatives = other_members.groupBy(col("member_of").alias("other_patch")).agg(
        F.min("other_point").alias("site_point")
    )
    candidates = sites_within(members, representatives, 2 * hop_km).filter(
        col("patch") < col("other_patch")
    )
    join_condition = (col("other_patch") == col("member_of")) & (
        distance_km("point", "other_point") <= hop_km
    )
    return (
        candidates.join(other_members, join_condition, "left_semi")
        .select("patch", "other_patch")
        .distinct()
    )
