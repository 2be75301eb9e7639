"""Tests for rasterization and overlap detection on tilings, stacked shapes and very large shapes."""

import pytest
from tallymesh.operators.raster import overlap, paint
from tests.support import figures
from tests.support.rows import assert_same_rows, create_df, to_tuples


def test_tiling_covers_each_cell_once_and_has_no_overlaps(spark):
    def get_coordinates(vertex):
        return 25 * (vertex % 7) - 70, 5 * (vertex // 7) - 9

    tiles = [
        (tri_id, *(coord for vertex in corners for coord in get_coordinates(vertex)))
        for tri_id, corners in enumerate(figures.triangulated_grid(6, 4))
    ]
    shapes = create_df(spark, "shapes", tiles)
    totals = paint.shape_visibility(shapes).selectExpr(
        "sum(n_covered)", "sum(n_visible)"
    )
    assert to_tuples(totals) == [(150 * 20, 150 * 20)]
    assert overlap.shape_overlap_pairs(shapes).isEmpty()


def test_only_topmost_of_identical_triangles_is_visible(spark):
    stacked_shapes = spark.range(100_000).selectExpr(
        "id AS tri_id",
        "0 AS color",
        "stack(1, 0L, 0L, 3L, 0L, 0L, 3L) AS (x1, y1, x2, y2, x3, y3)",
    )
    expected = [(x, y, 99_999, 0) for x, y in [(0, 0), (1, 0), (0, 1)]]
    assert_same_rows(paint.fill_triangles(stacked_shapes), expected)


def test_overlaps_are_exact_for_very_large_shapes(spark):
    extent = 1_000_000
    upper_half = (1, -extent, -extent, extent, -extent, extent, extent, 0)
    lower_half = (2, -extent, -extent, extent, extent, -extent, extent, 0)
    sliver_below_diagonal = (3, -extent, -extent, extent, extent, extent - 1, extent, 0)
    touching_diagonal = (4, 5, 5, 9, 5, 9, 1, 1)
    crossing_diagonal = (5, -70, -71, -68, -68, -71, -70, None)
    shapes = [upper_half, lower_half, sliver_below_diagonal]
    shapes += [touching_diagonal, crossing_diagonal]
    expected = [(2, 3, True), (1, 4, False), (1, 5, None), (2, 5, None), (3, 5, None)]
    assert_same_rows(
        overlap.shape_overlap_pairs(create_df(spark, "shapes", shapes)), expected
    )


def test_tile_sizes_must_be_powers_of_two(spark):
    with pytest.raises(ValueError, match="powers of two"):
        paint.raster_tile_pyramid(create_df(spark, "shapes", []), [4, 10])
