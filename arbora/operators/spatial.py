"""Quadtree aggregation of weighted points in the unit box.

Cells are addressed by ``(level, ix, iy)``: at level L the box is cut into
``2^L x 2^L`` cells of side ``2^-L`` and a point lies in cell
``floor(x * 2^L)``, capped at ``2^L - 1`` so the upper box edges belong to the
last cell. The tree is summed from its deepest cells upwards, and queries
join its cells with the points or areas that need them.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbora.functions.potentials import inverse_distance_sums
from arbora.session import reliable_checkpoint

DEFAULT_MAX_DEPTH = 16
DEFAULT_THETA = 0.01
FORCE_CONSTANT = 9.4
QUADRANT_NAMES = ("SW", "NE", "SE", "NW")


def filter_box(points: DataFrame, x0: float = 0.0, y0: float = 0.0, x1: float = 1.0, y1: float = 1.0) -> DataFrame:
    """Points inside the rectangle, all four edges included."""
    return points.filter(F.col("x").between(x0, x1) & F.col("y").between(y0, y1))


def assign_quadrant(points: DataFrame, x0: float = 0.0, y0: float = 0.0, x1: float = 1.0, y1: float = 1.0) -> DataFrame:
    """Quadrant of each point when the box is split at its midpoint.

    East is ``x >= mid_x`` and north ``y >= mid_y`` (midlines go up and right);
    numbers follow SW 0, NE 1, SE 2, NW 3.
    """
    east = F.col("x") >= (x0 + x1) / 2
    north = F.col("y") >= (y0 + y1) / 2
    q = F.when(~east & ~north, 0).when(east & north, 1).when(east, 2).otherwise(3)
    names = F.array(*[F.lit(n) for n in QUADRANT_NAMES])
    return points.select("line_no", q.alias("quadrant")).withColumn("name", F.get(names, F.col("quadrant")))


def cell_index(coord: Column, level: Column) -> Column:
    """Cell index of a unit-box coordinate at ``level``; the upper edge joins the last cell."""
    cells = F.pow(F.lit(2.0), level)
    return F.least(F.floor(coord * cells).cast("long"), cells.cast("long") - 1)


def quadtree_cells(points: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Cells of the quadtree that subdivides until a cell holds one point.

    Points are summed once in their cells of the deepest level, and those cells in all
    cells above them. A cell is kept when it is the root or its parent holds more than
    one point: each cell learns its parent's count in one window over the parent's
    children. ``cx, cy`` are geometric centres; ``mx, my`` (centre of mass) are kept
    for the far-field walk, ``bx, by`` name a cell of the deepest level inside it, the
    only filled one if the cell is a leaf.
    """
    bottom = F.lit(max_depth)
    deepest = points.groupBy(cell_index(F.col("x"), bottom).alias("_bx"), cell_index(F.col("y"), bottom).alias("_by")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("mass").alias("mass"),
        F.sum(F.col("mass") * F.col("x")).alias("_mx"),
        F.sum(F.col("mass") * F.col("y")).alias("_my"),
        F.sum("x").alias("_sx"),
        F.sum("y").alias("_sy"),
    )
    sums = ["n", "mass", "_mx", "_my", "_sx", "_sy"]
    within = [F.min(c).alias(c[1:]) for c in ("_bx", "_by")]
    at = deepest.select("*", F.explode(F.sequence(F.lit(0), bottom)).alias("level"))
    above = lambda c: F.expr(f"shiftright({c}, {int(max_depth)} - level)")
    all_cells = at.groupBy("level", above("_bx").alias("ix"), above("_by").alias("iy")).agg(*[F.sum(c).alias(c) for c in sums], *within)
    siblings = Window.partitionBy("level", F.shiftright("ix", 1), F.shiftright("iy", 1))
    kept = all_cells.withColumn("_parent_n", F.sum("n").over(siblings)).where("level = 0 OR _parent_n > 1")
    side = F.lit(1.0) / F.pow(F.lit(2.0), F.col("level"))
    # Centre of mass; with zero total mass the plain mean of the positions.
    # A single point is its own centre (the weighted mean would carry rounding).
    mx = F.when((F.col("n") > 1) & (F.col("mass") != 0), F.col("_mx") / F.col("mass")).otherwise(F.col("_sx") / F.col("n"))
    my = F.when((F.col("n") > 1) & (F.col("mass") != 0), F.col("_my") / F.col("mass")).otherwise(F.col("_sy") / F.col("n"))
    return kept.select(
        F.col("level").cast("int"),
        "ix",
        "iy",
        "n",
        "mass",
        ((F.col("ix") + 0.5) * side).alias("cx"),
        ((F.col("iy") + 0.5) * side).alias("cy"),
        side.alias("side"),
        ((F.col("n") == 1) | (F.col("level") == max_depth)).alias("is_leaf"),
        mx.alias("mx"),
        my.alias("my"),
        "bx",
        "by",
    )


CELL_COLUMNS = ["level", "ix", "iy", "n", "mass", "cx", "cy", "side", "is_leaf"]


def _with_leaf(points: DataFrame, leaves: DataFrame, max_depth: int) -> DataFrame:
    """Join points with their leaf: a leaf fills one cell of the deepest level only, so that cell finds it."""
    deepest = {b: cell_index(F.col(c), F.lit(max_depth)) for b, c in (("bx", "x"), ("by", "y"))}
    return points.withColumns(deepest).join(leaves, ["bx", "by"]).drop("bx", "by")


def leaf_depths(points: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """The quadtree leaf of every point: its level, cell and the points it shares it with.

    Every point lies in exactly one leaf. Shallow leaves mean sparse regions,
    leaves at ``max_depth`` with ``n > 1`` hold coincident or nearly coincident
    points.
    """
    leaves = quadtree_cells(points, max_depth).where("is_leaf").select("bx", "by", "level", "ix", "iy", F.col("n").alias("leaf_n"))
    return _with_leaf(points.select("line_no", "id", "x", "y"), leaves, max_depth).select("line_no", "id", "level", "ix", "iy", "leaf_n")


def nearest_points(points: DataFrame, max_depth: int = 20) -> DataFrame:
    """The closest other point of every point of the unit box: ``neighbour_line_no`` and ``distance``.

    Points at one position are neighbours at distance 0. A position that is alone in its
    leaf has another one in the cell above, so no nearest one is farther than that cell's
    diagonal: it is looked for in the cells of that size that the circle touches. Few
    positions can be alone in leaves of one size near a cell, so a crowded cell is read by
    few searches, and the work grows with the number of points, however they clump.
    Different positions within one cell of ``max_depth`` are compared with each other.

    ``neighbour_line_no`` and ``distance`` are null for a single point; ``line_no`` names
    a point, and an empty table gives an empty one.
    """
    places = points.groupBy("x", "y").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.count("*").alias("together"))
    places = reliable_checkpoint(places)
    leaves = quadtree_cells(places.withColumn("mass", F.lit(1.0)), max_depth).where("is_leaf").select("bx", "by", (F.col("level") - (F.col("n") == 1).cast("int")).alias("level"))
    alone = reliable_checkpoint(_with_leaf(places.where("together = 1"), leaves, max_depth).where("level >= 0").selectExpr("x as px", "y as py", "level"))
    levels = [r.level for r in alone.select("level").distinct().collect()]  # max_depth + 1 at most

    # Cells of the level, counted in cell sides from the point, that a circle of the cell's diagonal touches.
    side = "shiftleft(1L, level)"
    reach = lambda c: f"sequence(greatest(floor({c} * {side}) - 2, 0L), least(floor({c} * {side}) + 2, {side} - 1))"
    gap = lambda c, k: f"greatest({k} - {c} * {side}, {c} * {side} - {k} - 1, 0D)"
    touched = f"pow({gap('px', 'ix')}, 2) + pow({gap('py', 'iy')}, 2) <= 2.000001D"
    cells = alone.select("*", F.expr(f"explode({reach('px')})").alias("ix")).select("*", F.expr(f"explode({reach('py')})").alias("iy")).where(touched)

    level = F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level")
    others = places.select("x", "y", "first", level)
    others = others.select("*", *(cell_index(F.col(c), F.col("level")).alias(f"i{c}") for c in ("x", "y")))
    met = cells.join(others, ["level", "ix", "iy"]).where("x != px or y != py").withColumn("distance", F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py")))
    nearest = met.groupBy("px", "py").agg(F.min_by("first", "distance").alias("near"), F.min("distance").alias("apart"))

    found = places.join(nearest.withColumnsRenamed({"px": "x", "py": "y"}), ["x", "y"], "left")
    twin = F.when(F.col("line_no") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    shared = F.col("together") > 1
    return points.select("line_no", "id", "x", "y").join(found, ["x", "y"]).select(
        "line_no", "id", F.when(shared, twin).otherwise(F.col("near")).alias("neighbour_line_no"), F.when(shared, 0.0).otherwise(F.col("apart")).alias("distance")
    )


def probe_distances(points: DataFrame, probe: DataFrame) -> DataFrame:
    """Distance from the single probe row (``px``, ``py``) to every point."""
    return points.join(F.broadcast(probe.select("px", "py")), how="cross").select(
        "line_no", "id", F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py")).alias("distance")
    )


AREA_POINTS = 1 << 17


def _dealt_into_areas(points: DataFrame, size: int) -> DataFrame:
    """Add the ``area`` of each point: strips of equally many points, each cut into rectangles of about ``size``."""
    k = math.ceil(math.sqrt(points.count() / size))
    if k <= 1:
        return points.withColumn("area", F.lit(0))
    shares = [i / k for i in range(1, k)]
    across = points.agg(F.percentile_approx("x", shares)).first()[0]
    strips = points.withColumn("strip", reduce(Column.__add__, [(F.col("x") >= c).cast("int") for c in across]))
    cuts = strips.groupBy("strip").agg(F.percentile_approx("y", shares).alias("cuts"))
    return strips.join(F.broadcast(cuts), "strip").select(*points.columns, F.expr(f"strip * {k} + size(filter(cuts, c -> c <= y))").alias("area"))


def _area_sums(targets: pa.Table, sources: pa.Table) -> pa.Table:
    x, y, sx, sy, mass = (t[c].to_numpy() for t, c in ((targets, "x"), (targets, "y"), (sources, "x"), (sources, "y"), (sources, "mass")))
    return pa.table({"x": x, "y": y, "_v": inverse_distance_sums(x + 1j * y, sx + 1j * sy, mass)})


def far_field_sum(
    points: DataFrame,
    theta: float = DEFAULT_THETA,
    max_depth: int = DEFAULT_MAX_DEPTH,
    constant: float = FORCE_CONSTANT,
) -> DataFrame:
    """Barnes-Hut potential ``sum_j constant * m_i * m_j / d_ij`` for every point.

    Points at one position count as one, with their masses added. The points are dealt into
    rectangular areas of bounded size, and each area gets its own cut through the quadtree:
    a cell is taken whole, as its total mass at its centre of mass, when its side is below
    ``theta`` times its distance from the area; nearer cells are opened, down to single
    points. So an area needs its own surroundings and few cells of the rest, and no pairs of
    points are stored. Each area then sums its cut for its points in one task.
    Points coincident with the probe add nothing.
    """
    pts = reliable_checkpoint(points.groupBy("x", "y").agg(F.sum("mass").alias("mass")))
    cells = reliable_checkpoint(quadtree_cells(pts, max_depth).select("level", "ix", "iy", "n", "mass", "side", "is_leaf", "mx", "my"))
    dealt = _dealt_into_areas(pts, AREA_POINTS)
    bounds = dealt.groupBy(F.col("area").alias("into")).agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))

    def far(ix: str, iy: str, side: str) -> str:
        gaps = [f"greatest({c}0 - ({i} + 0.5D) * {side}, ({i} + 0.5D) * {side} - {c}1, 0D)" for c, i in (("x", ix), ("y", iy))]
        return f"({side} < {min(float(theta), 1.0)}D * hypot({', '.join(gaps)}))"

    whole, above = far("ix", "iy", "side"), far("shiftright(ix, 1)", "shiftright(iy, 1)", "(2 * side)")
    cut = cells.join(F.broadcast(bounds), F.expr(f"(level = 0 OR NOT {above}) AND (is_leaf OR {whole})"))
    # Leaves of the deepest level may hold several points; near ones count point by point.
    crowded = f"(n > 1 AND NOT {whole})"
    members = pts.select(*(cell_index(F.col(c), F.lit(max_depth)).alias(f"i{c}") for c in ("x", "y")), "x", "y", "mass")
    opened = cut.where(crowded).select("into", "ix", "iy").join(members, ["ix", "iy"]).select("into", "x", "y", "mass")
    sources = cut.where(f"NOT {crowded}").select("into", F.col("mx").alias("x"), F.col("my").alias("y"), "mass").unionByName(opened)
    total = dealt.groupBy("area").cogroup(sources.groupBy("into")).applyInArrow(_area_sums, "x double, y double, _v double")
    potential = F.lit(constant) * F.col("mass") * F.coalesce(F.col("_v"), F.lit(0.0))
    return points.join(total, ["x", "y"], "left").select("line_no", "id", potential.alias("potential"))
