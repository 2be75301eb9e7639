"""Find overlapping triangles with a spatial join on a hierarchical grid.

Each triangle is indexed on the finest grid where it touches only a few cells (its ``home`` cell
size), and two triangles are joined on the grid of the smaller one. Larger triangles are projected
down one level at a time, pruning cells that contain no smaller shapes. A very large triangle
therefore costs nothing in empty regions, and a sliver is paired only with adjacent shapes.
Candidate pairs are then checked with an exact overlap test.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import geometry
from tallymesh.operators.raster.runs import valid_shapes
from tallymesh.plans.joins import HotKeys, join_in_blocks
from tallymesh.plans.scratch import materialize, measure

# Number of child cells per parent cell along each axis.
_GRID_BRANCHING_FACTOR = 8
_CELL_SIZES = [_GRID_BRANCHING_FACTOR**level for level in range(1, 9)]
_MAX_CELLS = 12
_CELL_KEYS = ("cell_size", "cell_x", "cell_y")


def shape_overlap_pairs(shapes: DataFrame) -> DataFrame:
    """Return shape pairs ``t1 < t2`` with a positive overlap area, and a ``same_color`` flag."""
    bboxes_overlap = " AND ".join(
        f"least({left}{axis}1, {left}{axis}2, {left}{axis}3) < "
        f"greatest({right}{axis}1, {right}{axis}2, {right}{axis}3)"
        for axis in "xy"
        for left, right in (("a_", "b_"), ("b_", "a_"))
    )
    return (
        overlap_candidates(shapes)
        .filter(F.expr(bboxes_overlap) & geometry.interiors_overlap("a_", "b_"))
        .selectExpr(
            "least(a_tri_id, b_tri_id) AS t1",
            "greatest(a_tri_id, b_tri_id) AS t2",
            "a_color = b_color AS same_color",
        )
        .distinct()
    )


def overlap_candidates(shapes: DataFrame) -> DataFrame:
    """Return candidate pairs ``a_...``, ``b_...`` with positive winding, once per shared cell."""
    extent = F.expr("greatest(x1, x2, x3) - least(x1, x2, x3) + y3 - y1")
    eligible_sizes = (
        F.when(
            geometry.twice_area() / (2 * size**2) + extent / size <= _MAX_CELLS, size
        )
        for size in _CELL_SIZES
    )
    sized_shapes = valid_shapes(shapes).select(
        "tri_id",
        "color",
        *geometry.COORDINATES,
        F.coalesce(*eligible_sizes).alias("home"),
    )
    home_cells, stats = measure(
        _explode_to_cells(sized_shapes.withColumn("cell_size", F.col("home"))),
        sizes=F.collect_set("home"),
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        # Non-null doubles represent the coordinate products exactly and need no overflow or null
        # checks, which would make the generated overlap test too large for the JVM to compile.
        return df.withColumns(geometry.corners_wound_positively()).selectExpr(
            *_CELL_KEYS,
            *(f"{name} AS {prefix}{name}" for name in ("tri_id", "color", "home")),
            *(
                f"coalesce(double({name}), 0D) AS {prefix}{name}"
                for name in geometry.COORDINATES
            ),
        )

    all_cells = reduce(
        DataFrame.unionByName,
        _project_to_finer_grids(home_cells, stats.sizes),
        home_cells,
    )
    candidates = join_in_blocks(
        prefix_columns(home_cells, "a_"), prefix_columns(all_cells, "b_"), _CELL_KEYS
    )
    return candidates.filter("a_home < b_home OR a_tri_id < b_tri_id")


def _project_to_finer_grids(
    home_cells: DataFrame, home_sizes: list[int]
) -> list[DataFrame]:
    """Project shapes onto each finer grid, keeping only occupied cells and their ancestors."""
    sizes = [
        size
        for size in _CELL_SIZES
        if home_sizes and min(home_sizes) <= size < max(home_sizes)
    ]
    if not sizes:
        return []
    occupied_cells = materialize(
        home_cells.withColumn("size", F.explode(F.lit(sizes)))
        .filter("size >= home")
        .selectExpr(
            "size", "floor(cell_x * home / size)", "floor(cell_y * home / size)"
        )
        .toDF(*_CELL_KEYS)
        .distinct()
    )
    levels: list[DataFrame] = []
    for size in reversed(sizes):
        parents = reduce(
            DataFrame.union,
            levels[-1:],
            home_cells.filter(F.col("home") == size * _GRID_BRANCHING_FACTOR),
        )
        children = _explode_to_cells(parents.withColumn("cell_size", F.lit(size)))
        hot_keys = HotKeys.from_sample(children, _CELL_KEYS)
        matched = hot_keys.join(
            children,
            occupied_cells.filter(F.col("cell_size") == size),
            _CELL_KEYS,
            "semi",
        )
        levels.append(materialize(matched.select(*home_cells.columns)))
    return levels


def _explode_to_cells(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per cell of ``cell_size`` that its interior intersects.

    If a row already has a cell from the next coarser grid, the output is clipped to that cell.
    """
    size = F.col("cell_size")

    def explode_axis(cell_col: str, low: Column, high: Column) -> Column:
        first = F.floor(low / size)
        last = F.ceil(high / size) - 1
        if cell_col in shapes.columns:
            start = F.col(cell_col) * _GRID_BRANCHING_FACTOR
            first = F.greatest(first, start)
            last = F.least(last, start + _GRID_BRANCHING_FACTOR - 1)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    return (
        shapes.withColumn("cell_y", explode_axis("cell_y", F.col("y1"), F.col("y3")))
        .withColumns(
            {
                "y_from": F.expr("greatest(y1, cell_y * cell_size)"),
                "y_to": F.expr("least(y3, (cell_y + 1) * cell_size)"),
            }
        )
        .withColumns(dict(zip(("x_from", "x_to"), geometry.x_extent("y_from", "y_to"))))
        .withColumn("cell_x", explode_axis("cell_x", F.col("x_from"), F.col("x_to")))
        .drop("y_from", "y_to", "x_from", "x_to")
    )
