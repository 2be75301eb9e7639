"""Tests for mesh coloring across multiple blocks, on heavily shared edges and on closed solids."""

import itertools

import pytest

from tallymesh.operators.mesh import coloring, three_coloring
from tallymesh.plans.scratch import StepCheckpointer
from tallymesh.settings import ROWS_PER_TASK
from tests.support import figures
from tests.support.properties import (
    assert_first_fit_coloring,
    assert_three_colored,
    mesh_neighbors,
)
from tests.support.rows import assert_same_rows, create_df, to_tuples
from tests.support.sessions import session_with_config


@pytest.mark.parametrize("scattered", [False, True])
def test_multi_block_coloring_is_independent_of_partitioning(spark, scattered):
    shapes = (
        figures.triangulated_grid(15, 15),
        figures.wheel(301),
        figures.tetrahedron(),
        figures.book(6),
    )
    triangles = figures.mesh_rows(*shapes, scattered=scattered)
    mesh_df = create_df(spark, "mesh", triangles)
    first, second = (
        to_tuples(coloring.color_triangles(df, block_rows=128))
        for df in (mesh_df, mesh_df.repartition(3))
    )
    assert_first_fit_coloring(first, mesh_neighbors(triangles))
    assert_same_rows(first, second)


@pytest.mark.parametrize("apex", ["id", "id % 2"])
def test_triangles_sharing_one_hot_edge_get_distinct_colors(spark, apex):
    mesh_df = spark.range(20_000).selectExpr(
        "id AS tri_id", "-1L AS a", "-2L AS b", f"{apex} AS c"
    )
    colors = coloring.color_triangles(mesh_df).toArrow()["color"].to_pylist()
    assert sorted(colors) == list(range(20_000))


def test_adjacent_hot_edges_avoid_conflicts_and_keep_preassigned_colors(cramped):
    second_book = [(-1, 0, apex) for apex in range(100, 130)]
    attached_triangles = [(-2, apex, 500 + apex) for apex in range(4)]
    triangles = figures.mesh_rows(
        figures.book(80) + second_book + attached_triangles, scattered=True
    )
    ids = [row[0] for row in triangles]
    preassigned = {
        ids[7]: 2,
        ids[8]: 70,
        ids[85]: 1,
        **dict(zip(ids[-4:], [0, 0, 1, 79])),
    }
    schema = "tri_id BIGINT, figure_id BIGINT, a BIGINT, b BIGINT, c BIGINT, color INT"
    mesh_df = create_df(
        cramped, schema, [(*row, preassigned.get(row[0])) for row in triangles]
    )
    colored_rows = to_tuples(coloring.complete_coloring(mesh_df, block_rows=16))
    assert_first_fit_coloring(colored_rows, mesh_neighbors(triangles), preassigned)
    assert {
        row[0]: row[-1] for row in colored_rows if row[0] in preassigned
    } == preassigned


def test_coloring_with_many_triangles_on_every_edge(spark):
    triangles = figures.mesh_rows(list(itertools.combinations(range(26), 3)))
    colored_df = coloring.color_triangles(create_df(spark, "mesh", triangles))
    assert_first_fit_coloring(to_tuples(colored_df), mesh_neighbors(triangles))


def test_dense_cluster_takes_few_passes_and_reprocesses_only_uncolored_triangles(
    spark, tmp_path
):
    dense_cluster = list(itertools.combinations(range(50), 3))
    triangles = figures.mesh_rows(dense_cluster, figures.triangulated_grid(90, 90))
    mesh_df = create_df(spark, "mesh", triangles)
    colored_df = coloring.color_triangles(
        mesh_df, block_rows=16_384, progress=StepCheckpointer(str(tmp_path))
    )
    assert_first_fit_coloring(to_tuples(colored_df), mesh_neighbors(triangles))
    checkpoint_dfs = [
        spark.read.parquet(str(step_path))
        for step_path in sorted(tmp_path.glob("step-*"))
    ]
    assert len(checkpoint_dfs) <= 4
    for previous_df, current_df in itertools.pairwise(checkpoint_dfs):
        assert current_df.count() == previous_df.filter("color IS NULL").count()


@pytest.mark.parametrize(
    ("shapes", "most_passes"),
    [
        ([list(itertools.combinations(range(28), 3))], 3),
        ([figures.book(100)] * 100, 2),
        ([figures.strip(100) * 50], 4),
    ],
    ids=["clump", "books", "copies"],
)
def test_edge_groups_that_fit_in_one_block_take_few_passes_without_sorting(
    spark, tmp_path, monkeypatch, shapes, most_passes
):
    monkeypatch.delattr(coloring, "color_teams")
    triangles = figures.mesh_rows(*shapes, scattered=True)
    mesh_df = create_df(spark, "mesh", triangles)
    colored_df = coloring.color_triangles(
        mesh_df, block_rows=2048, progress=StepCheckpointer(str(tmp_path))
    )
    assert_first_fit_coloring(to_tuples(colored_df), mesh_neighbors(triangles))
    assert len(list(tmp_path.glob("step-*"))) <= most_passes


@pytest.mark.parametrize("rows_per_task", ["250000", "500"])
def test_closed_solids_are_three_colored(spark, rows_per_task):
    solids = [figures.bipyramid(n) for n in (3, 4, 5, 7, 31, 100)]
    triangles = figures.mesh_rows(
        *solids, figures.triangulated_grid(12, 12), scattered=True
    )
    mesh_df = create_df(
        session_with_config(spark, {ROWS_PER_TASK: rows_per_task}), "mesh", triangles
    )
    assert coloring.color_triangles(mesh_df).filter("color = 3").count() > 5
    colored_df = three_coloring.mesh_three_coloring(mesh_df)
    assert_three_colored(to_tuples(colored_df), mesh_neighbors(triangles))


def test_repair_leaves_valid_coloring_unchanged(spark):
    colored_rows = [
        (*row, 100 + row[0] % 2) for row in figures.mesh_rows(figures.strip(9))
    ]
    repaired_df = coloring.mesh_paint_repair(create_df(spark, "mesh", colored_rows))
    assert_same_rows(repaired_df, [(row[0], True, row[-1]) for row in colored_rows])
