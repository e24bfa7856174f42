"""Quadtree jobs over the particle text table.

Functions named after a report take ``(spark, tables_dir)`` and return a
DataFrame; ``*_SQL`` constants state the same results in SQL over the raw table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.operators import spatial as sp
from arbora.session import read_table, shared_dir
from arbora.sources import generators
from arbora.sources import particles as parts

log = logging.getLogger("arbora.spatial")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "particle_lines").select("line_no", "line")


def _particles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parts.particles(_lines(spark, tables_dir))


def _in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.filter_box(_particles(spark, tables_dir))


def run_scan_particles(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Parse particle lines: the invalid ones (with their line_no) are written to
    ``out_dir/quarantine`` and counted; the valid particles are returned."""
    lines = spark.read.parquet(lines_path).select("line_no", "line")
    parts.particle_errors(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    log.info("quarantined %d particle lines", spark.read.parquet(f"{out_dir}/quarantine").count())
    return parts.particles(lines)


def scan_particles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arbora.session import table_path

    return run_scan_particles(spark, table_path(tables_dir, "particle_lines"), shared_dir(spark, "particles"))


def filter_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_box(spark, tables_dir)


def assign_quadrant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.assign_quadrant(_in_box(spark, tables_dir))


def quadtree_cells(spark: SparkSession, tables_dir: str, max_depth: int = sp.DEFAULT_MAX_DEPTH) -> DataFrame:
    return sp.quadtree_cells(_in_box(spark, tables_dir), max_depth).select(*sp.CELL_COLUMNS)


def write_particles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid particles as ``id x y mass`` text and return what was written."""
    points = _particles(spark, tables_dir)
    folder = shared_dir(spark, "particle_text")
    parts.write_particle_text(points, folder)
    return parts.read_back_particle_text(points, folder)


def generate_particles(spark: SparkSession, tables_dir: str, length: float = 1.0, max_mass: float = 1.0, seed: int = 0) -> DataFrame:
    return generators.particles(_lines(spark, tables_dir).select("line_no"), length, max_mass, seed)


def run_quadtree_probe(spark: SparkSession, particles_path: str, out_dir: str, max_depth: int = sp.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Whole job: parse and validate the particle text, quarantine bad lines, write
    the cell table, and return the distance from the first particle in the box
    (lowest line_no) to every particle in the box."""
    lines = spark.read.parquet(particles_path).select("line_no", "line")
    parts.particle_errors(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    inside = sp.filter_box(parts.particles(lines))
    sp.quadtree_cells(inside, max_depth).select(*sp.CELL_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/cells")
    probe = inside.agg(F.min_by(F.struct("x", "y"), "line_no").alias("p")).select(F.col("p.x").alias("px"), F.col("p.y").alias("py"))
    return sp.probe_distances(inside, probe.filter(F.col("px").isNotNull()))


def quadtree_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arbora.session import table_path

    return run_quadtree_probe(spark, table_path(tables_dir, "particle_lines"), shared_dir(spark, "quadtree_probe"))


def quadtree_leaf_depths(spark: SparkSession, tables_dir: str, max_depth: int = sp.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Per particle in the box, the level and cell of its quadtree leaf and how
    many particles share that leaf: a measure of local clumping."""
    return sp.leaf_depths(_in_box(spark, tables_dir), max_depth)


def nearest_particle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every particle in the box, the closest other one and its distance."""
    return sp.nearest_points(_in_box(spark, tables_dir))


def far_field_sum(spark: SparkSession, tables_dir: str, theta: float = sp.DEFAULT_THETA) -> DataFrame:
    return sp.far_field_sum(_in_box(spark, tables_dir), theta)


# ---------------------------------------------------------------------------
# SQL statements of the same results.

PARTICLES_CTE = r"""
ptok AS (
    SELECT line_no, CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END AS f
    FROM particle_lines
), pparsed AS (
    SELECT line_no, len(f) AS nf,
        CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(f[2] AS DOUBLE) END AS x,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(f[3] AS DOUBLE) END AS y,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(f[4] AS DOUBLE) END AS mass
    FROM ptok
), particles AS (
    SELECT line_no, id, x, y, mass FROM pparsed
    WHERE nf = 4 AND id IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(mass)
), inbox AS (
    SELECT * FROM particles WHERE x BETWEEN 0 AND 1 AND y BETWEEN 0 AND 1
)"""

SCAN_PARTICLES_SQL = f"WITH {PARTICLES_CTE} SELECT * FROM particles"
FILTER_BOX_SQL = f"WITH {PARTICLES_CTE} SELECT * FROM inbox"
ASSIGN_QUADRANT_SQL = f"""WITH {PARTICLES_CTE}, q AS (
    SELECT line_no, CASE WHEN x < 0.5 AND y < 0.5 THEN 0 WHEN x >= 0.5 AND y >= 0.5 THEN 1
                         WHEN x >= 0.5 THEN 2 ELSE 3 END AS quadrant FROM inbox)
SELECT line_no, quadrant, ['SW', 'NE', 'SE', 'NW'][quadrant + 1] AS name FROM q"""
QUADTREE_CELLS_SQL = f"""WITH {PARTICLES_CTE}, levels_at AS (
    SELECT level, least(floor(x * (1::BIGINT << level))::BIGINT, (1::BIGINT << level) - 1) AS ix,
           least(floor(y * (1::BIGINT << level))::BIGINT, (1::BIGINT << level) - 1) AS iy, mass
    FROM inbox CROSS JOIN (SELECT range AS level FROM range(0, 17)) lv
), c AS (SELECT level, ix, iy, count(*)::BIGINT AS n, sum(mass) AS mass FROM levels_at GROUP BY ALL)
SELECT c.level::INTEGER AS level, c.ix, c.iy, c.n, c.mass,
       (c.ix + 0.5) / (1::BIGINT << c.level) AS cx, (c.iy + 0.5) / (1::BIGINT << c.level) AS cy,
       1.0 / (1::BIGINT << c.level) AS side, c.n = 1 OR c.level = 16 AS is_leaf
FROM c WHERE c.level = 0 OR EXISTS (
    SELECT 1 FROM c p WHERE p.level = c.level - 1 AND p.ix = c.ix >> 1 AND p.iy = c.iy >> 1 AND p.n > 1)"""
QUADTREE_LEAF_DEPTHS_SQL = f"""WITH {PARTICLES_CTE}, levels_at AS (
    SELECT line_no, id, level::INTEGER AS level, least(floor(x * (1::BIGINT << level))::BIGINT, (1::BIGINT << level) - 1) AS ix,
           least(floor(y * (1::BIGINT << level))::BIGINT, (1::BIGINT << level) - 1) AS iy
    FROM inbox CROSS JOIN (SELECT range AS level FROM range(0, 17)) lv
), c AS (SELECT level, ix, iy, count(*)::BIGINT AS n FROM levels_at GROUP BY ALL),
kept AS (
    SELECT c.* FROM c WHERE c.level = 0 OR EXISTS (
        SELECT 1 FROM c p WHERE p.level = c.level - 1 AND p.ix = c.ix >> 1 AND p.iy = c.iy >> 1 AND p.n > 1))
SELECT a.line_no, a.id, a.level, a.ix, a.iy, k.n AS leaf_n
FROM levels_at a JOIN kept k USING (level, ix, iy) WHERE k.n = 1 OR k.level = 16"""

QUADTREE_PROBE_SQL = f"""WITH {PARTICLES_CTE}, probe AS (SELECT arg_min(x, line_no) AS px, arg_min(y, line_no) AS py FROM inbox)
SELECT line_no, id, sqrt((x - px) * (x - px) + (y - py) * (y - py)) AS distance FROM inbox CROSS JOIN probe"""
