"""Connect 3D points within a maximum distance of each other, without enumerating all close pairs.

Space is divided into a grid of cubes small enough that all points in a cube are within range of
each other; each is linked to the cube's anchor point. Two nearby cubes are linked if any pair of
their points is within range. One sample point and the bounding box of each cube usually decide
this. Otherwise, both boxes are subdivided until they do. Dense regions therefore need only
aggregations rather than pairwise comparisons.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.workspace import materialize, materialize_step

_AXES = ("x", "y", "z")

# A cube's diagonal is just under the maximum distance, so points within range are at most two
# cubes apart per axis.
_CUBES_PER_REACH = math.sqrt(3) * 1.001
_REACH_IN_CUBES = 2

# Cubes are joined to their neighbours in blocks of this side length, which bounds every join group.
_CUBES_PER_BLOCK = 8


def find_edges_within_distance(points: DataFrame, max_distance: float) -> DataFrame:
    """Return edges (`a`, `b`) between the ids of points (`id`, `x`, `y`, `z`).

    Two ids are in the same connected component if and only if a chain of steps, each no longer
    than `max_distance`, connects their points.
    """
    cube_size = max_distance / _CUBES_PER_REACH
    points = points.withColumn(
        "cell", F.array(*(F.floor(F.col(axis) / cube_size) for axis in _AXES))
    )
    cubes = materialize(
        points.groupBy("cell").agg(F.min("id").alias("anchor"), _bounding_box_agg())
    )
    edges = [
        null_safe_join(points, cubes, ["cell"], "inner")
        .select("id", "anchor")
        .toDF("a", "b")
    ]

    pairs = _find_neighbor_cubes(cubes)
    for step in itertools.count(1):
        pairs = materialize_step(
            pairs.filter(_min_box_distance("low", "high") <= max_distance), step
        )
        connected = (
            pairs.filter(_min_box_distance("sample", "sample") <= max_distance)
            .select("a", "b")
            .distinct()
        )
        edges.append(connected)
        pairs = null_safe_join(pairs, connected, ["a", "b"], "left_anti")
        if pairs.isEmpty():
            return union_all(edges)
        points = materialize_step(_subdivide_boxes(points, pairs), step)
        child_boxes = (
            points.groupBy("parent", "cell").agg(_bounding_box_agg()).drop("cell")
        )
        for box_col in ("box_a", "box_b"):
            pairs = pairs.withColumn("parent", F.col(box_col).cell).drop(box_col)
            pairs = null_safe_join(
                pairs,
                child_boxes.withColumnRenamed("box", box_col),
                ["parent"],
                "inner",
            )
        pairs = pairs.drop("parent")


def _bounding_box_agg() -> Column:
    """Aggregate a cell's points into the corners of their bounding box and one sample point."""
    return F.struct(
        "cell",
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct(*_AXES)).alias("sample"),
    ).alias("box")


def _min_box_distance(low_field: str, high_field: str) -> Column:
    """Return the minimum distance between `box_a` and `box_b`, using the given corner fields."""
    a, b = F.col("box_a"), F.col("box_b")
    gaps = [
        F.greatest(
            a[low_field][axis] - b[high_field][axis],
            b[low_field][axis] - a[high_field][axis],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    return F.sqrt(sum(gap * gap for gap in gaps))


def _find_neighbor_cubes(cubes: DataFrame) -> DataFrame:
    """Return candidate pairs of cubes that may be within range of each other.

    Cubes are self-joined by block. Those near a block boundary are replicated to the adjacent
    blocks on the right side of the join.
    """

    def block_index(axis: int, offset: int = 0) -> Column:
        return F.floor((F.col("cell")[axis] + offset) / _CUBES_PER_BLOCK)

    block_cols = [f"block_{axis}" for axis in _AXES]
    left = cubes.withColumnsRenamed({"anchor": "a", "box": "box_a"})
    right = cubes.withColumnsRenamed({"anchor": "b", "box": "box_b"})
    for axis, block_col in enumerate(block_cols):
        left = left.withColumn(block_col, block_index(axis))
        nearby_blocks = F.sequence(
            block_index(axis, -_REACH_IN_CUBES), block_index(axis, _REACH_IN_CUBES)
        )
        right = right.withColumn(block_col, F.explode(nearby_blocks))
    pairs = left.drop("cell").join(right.drop("cell"), block_cols)
    return pairs.filter(F.col("a") < F.col("b")).drop(*block_cols)


def _subdivide_boxes(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Split each box in `pairs` into octants and return its points with their new cells."""
    boxes = pairs.select(F.inline(F.array("box_a", "box_b"))).distinct()
    in_upper_half = [
        (F.col(axis) - F.col("low")[axis] > F.col("high")[axis] - F.col(axis)).cast(
            "bigint"
        )
        for axis in _AXES
    ]
    return null_safe_join(points, boxes, ["cell"], "inner").select(
        F.col("cell").alias("parent"),
        F.concat("cell", F.array(*in_upper_half)).alias("cell"),
        *_AXES,
    )
