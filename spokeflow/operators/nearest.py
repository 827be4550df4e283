"""Exact geospatial k-nearest-neighbor search that scales to any site density."""

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.geo import PRECISION_M, distance_m, to_ecef
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.ordered import top_per_key
from spokeflow.runtime.workspace import materialize

# Grid cells are subdivided by four along each axis until none contains more sites than this.
SITES_PER_CELL = 64

_AXES = ("x", "y", "z")


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, count: int, radius_m: float
) -> DataFrame:
    """Find the nearest sites (site_id, position) for each distinct ``position`` in ``points``.

    Returns position, site_id, distance_m and site_rank for up to ``count`` sites within the radius.
    Ties are broken by the highest site_id.

    A plain grid join would pair each point with every site in range, and that fan-out grows with
    the data. Instead, each point starts with its eight surrounding grid cells and refines them
    level by level, pruning every cell that is provably farther away than ``count`` other sites.
    """
    sites = top_per_key(sites, ["position"], [F.desc("site_id")], count, "rank")
    sites = materialize(sites.withColumns(to_ecef(F.col("position"))))
    cell_widths = [2.0 * radius_m]
    while cell_widths[-1] > PRECISION_M and _has_overfull_cell(sites, cell_widths[-1]):
        cell_widths.append(cell_widths[-1] / 4)

    neighbor_cells = [
        _grid_cell(cell_widths[0], -radius_m, offsets)
        for offsets in product((0, 1), repeat=3)
    ]
    candidates = (
        points.select("position")
        .distinct()
        .withColumns(to_ecef(F.col("position")))
        .withColumn("cell", F.explode(F.array(*neighbor_cells)))
    )
    for parent_width, child_width in pairwise(cell_widths):
        candidates = materialize(
            _refine_candidate_cells(
                candidates, sites, parent_width, child_width, count, radius_m
            )
        )

    site = F.struct("site_id", F.col("position").alias("site_position"))
    sites_by_cell = sites.groupBy(_grid_cell(cell_widths[-1]).alias("cell")).agg(
        F.collect_list(site).alias("sites")
    )
    distance = distance_m(F.col("position"), F.col("site_position"))
    pairs = (
        lookup_join(candidates, sites_by_cell, ["cell"], "inner")
        .select("position", F.inline("sites"))
        .select("position", "site_id", distance.alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )
    nearest_first = [F.asc("distance_m"), F.desc("site_id")]
    return top_per_key(pairs, ["position"], nearest_first, count, "site_rank")


def _grid_cell(
    width: float, shift: float = 0.0, offsets: tuple[int, ...] = (0, 0, 0)
) -> Column:
    indices = (
        F.floor((F.col(axis) + shift) / width) + offset
        for axis, offset in zip(_AXES, offsets)
    )
    return F.array(*indices)


def _has_overfull_cell(sites: DataFrame, width: float) -> bool:
    return (
        not sites.groupBy(_grid_cell(width))
        .count()
        .filter(F.col("count") > SITES_PER_CELL)
        .isEmpty()
    )


def _refine_candidate_cells(
    candidates: DataFrame,
    sites: DataFrame,
    parent_width: float,
    child_width: float,
    count: int,
    radius_m: float,
) -> DataFrame:
    """Replace each candidate cell with the child cells (at most 64) that may contain a nearest site."""
    child_cells = (
        sites.groupBy(
            _grid_cell(parent_width).alias("cell"),
            _grid_cell(child_width).alias("part"),
        )
        .agg(
            F.count("*").alias("sites"),
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        )
        .groupBy("cell")
        .agg(F.collect_list(F.struct("part", "sites", "low", "high")).alias("parts"))
    )
    bbox_offsets = [
        (F.col("low")[a] - F.col(a), F.col(a) - F.col("high")[a]) for a in _AXES
    ]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in bbox_offsets)
    )
    max_distance = F.sqrt(
        sum(F.least(below, above) ** 2 for below, above in bbox_offsets)
    )

    point_window = Window.partitionBy("position")
    has_enough_sites = F.sum("sites").over(point_window.orderBy("farthest")) >= count
    return (
        lookup_join(candidates, child_cells, ["cell"], "inner")
        .select("position", *_AXES, F.inline("parts"))
        .withColumns({"nearest": min_distance - PRECISION_M, "farthest": max_distance})
        .filter(F.col("nearest") <= radius_m)
        .withColumn(
            "sure_within",
            F.when(has_enough_sites, F.col("farthest")).otherwise(radius_m),
        )
        .withColumn("sure_within", F.min("sure_within").over(point_window))
        .filter("nearest <= sure_within")
        .select("position", *_AXES, F.col("part").alias("cell"))
    )
