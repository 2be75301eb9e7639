"""End-to-end CLI tests, from input paths to written output."""

from pathlib import Path

import pytest

from tallymesh.cli import main
from tallymesh.queries.catalog import all_queries
from tallymesh.sources.database import TableExistsError
from tests.support.rows import assert_same_rows, timestamp_at, create_df
from tests.support.sessions import data_dir


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@name`` to a path under ``tmp_path``, and read its outputs."""

    def run_command(command, *output_names):
        main(command.replace("@", f"{tmp_path}/").split())
        return [spark.read.parquet(str(tmp_path / name)) for name in output_names]

    return run_command


@pytest.fixture
def given(spark, tmp_path):
    return lambda table, *rows: create_df(spark, table, rows).write.parquet(
        str(tmp_path / table)
    )


def test_count_pairs_overwrites_output_on_rerun(run, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ["1.1.1.1 2.2.2.2", "", "1.1.1.1", "1.1.1.1 2.2.2.256", "1.1.1.1,2.2.2.2 x"]
    (tmp_path / "log").write_text("\n".join(lines))
    for _ in range(2):
        counts_df, quarantine_df = run(
            "count-pairs --input @log --output @out --quarantine @bad", "out", "bad"
        )
        assert_same_rows(counts_df, [("1.1.1.1", "2.2.2.2", 2)])
        assert_same_rows(
            quarantine_df.select("reason"), [["blank"], ["short"], ["bad_address"]]
        )


def test_store_means_replaces_table_only_in_overwrite_mode(run, tmp_path, database):
    # Dummy password; the embedded database does not check it.
    (tmp_path / "secret").write_text("not-real\n")
    command = (
        f"store-means --input @csv --quarantine @bad --url {database.url} --table t"
    )
    command += " --user app --password-file @secret"
    (tmp_path / "csv").write_text("a,m,,1\na,m,,2\nbroken")
    [quarantine_df] = run(command, "bad")
    assert_same_rows(quarantine_df.select("line"), [["broken"]])
    (tmp_path / "csv").write_text("a,m,,")
    with pytest.raises(TableExistsError):
        run(command)
    assert_same_rows(database.read("t"), [("a", "m", 2, 1.5)])
    run(f"{command} --mode overwrite")
    assert_same_rows(database.read("t"), [("a", "m", 0, None)])


def test_color_mesh_quarantines_invalid_triangles(run, given):
    given("mesh", (1, 0, 1, 2, 3), (2, 0, 2, 3, 4), (3, 0, 5, 5, 6), (4, 0, None, 1, 2))
    colors_df, quarantine_df = run(
        "color-mesh --input @mesh --output @out --quarantine @bad", "out", "bad"
    )
    assert_same_rows(colors_df, [(1, 0, 0), (2, 0, 1)])
    assert_same_rows(
        quarantine_df.select("tri_id", "reason"),
        [(3, "repeated_corner"), (4, "null_corner")],
    )


def test_paint_quarantines_degenerate_shapes(run, given):
    valid_shapes = [(1, 0, 0, 2, 0, 0, 2, 0), (2, 2, 0, 2, 2, 0, 2, 1)]
    given("shapes", *valid_shapes, (3, 0, 0, 1, 1, 2, 2, 2), (4, None))
    cells_df, quarantine_df = run(
        "paint --input @shapes --output @out --quarantine @bad", "out", "bad"
    )
    assert_same_rows(cells_df, [(0, 0, 1, 0), (0, 1, 2, 1), (1, 0, 2, 1), (1, 1, 2, 1)])
    assert_same_rows(
        quarantine_df.select("tri_id", "reason"),
        [(3, "zero_area"), (4, "null_coordinate")],
    )


def test_build_tiles_partitions_output_by_tile_size(run, given, tmp_path):
    given("shapes", (1, 0, 0, 2, 0, 0, 2, 0))
    run("build-tiles --input @shapes --output @out")
    partition_dirs = {
        path.name for path in (tmp_path / "out").iterdir() if path.is_dir()
    }
    assert partition_dirs == {f"tile_size={size}" for size in (4, 16, 64, 256)}


def test_classify_triangles_uses_vertex_colors(run, given):
    given("graph_edges", (1, 2), (3, 2), (1, 3))
    given("vertex_colors", (1, 0), (2, 0), (3, 4))
    command = (
        "classify-triangles --input @graph_edges --colors @vertex_colors --output @out"
    )
    assert_same_rows(*run(command, "out"), [(1, 2, 3, 2)])


def test_classify_triangles_falls_back_to_edge_colors(run, given):
    given(
        "graph_edges",
        (1, 2, 0),
        (3, 2, 1),
        (1, 3, 2),
        (3, 4, 1),
        (2, 4, 1),
        (1, 4, None),
    )
    command = "classify-triangles --input @graph_edges --output @out"
    assert_same_rows(*run(command, "out"), [(1, 2, 3, 3), (2, 3, 4, 1)])


def test_export_writes_streaming_job_table(run, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("1.1.1.1 2.2.2.2")
    run("stream --job pair-counts --input @logs --store @job")
    [counts_df] = run("export --store @job --table pair_counts --output @out", "out")
    assert_same_rows(counts_df, [("1.1.1.1", "2.2.2.2", 1)])


@pytest.mark.parametrize("option", ["--flush", "--complete-until 2025-03-04"])
def test_stream_flushes_final_windows(run, given, option):
    given(
        "flows",
        *(
            (i, timestamp_at(), timestamp_at(), None, "1.1.1.1", f"2.2.2.{i}")
            for i in range(20)
        ),
    )
    command = f"stream --job fan-out-alerts --input @flows --store @job {option}"
    [alerts_df] = run(command, "job/alerts")
    assert_same_rows(
        alerts_df, [(timestamp_at(minutes=start), "1.1.1.1", 20) for start in (-5, 0)]
    )


def test_upsert_means_writes_to_database(run, given, database):
    given("readings", (1, 7, "rtt", timestamp_at(), timestamp_at(), 3.0))
    run(
        f"upsert-means --input @readings --store @ledger --url {database.url} --table t"
    )
    assert_same_rows(database.read("t"), [(7, "rtt", timestamp_at().date(), 1, 3.0)])


def test_import_records_reads_text_format(run, tmp_path):
    (tmp_path / "notes").write_text("one\n\ntwo")
    command = (
        "import-records --input @notes --format text --output @out --quarantine @bad"
    )
    assert_same_rows(run(command, "out")[0].select("line"), [["one"], [""], ["two"]])


def test_stream_means_writes_to_database(run, given, database):
    given("readings", (1, 7, "rtt", timestamp_at(), timestamp_at(), 3.0))
    run(f"stream-means --input @readings --store @job --url {database.url} --table t")
    assert_same_rows(
        database.read("t"),
        [("rtt", timestamp_at(minutes=-15 * i), 1, 3.0) for i in range(4)],
    )


def test_correct_means_excludes_voided_readings(run, given, database):
    given(
        "readings",
        (1, 7, "rtt", timestamp_at(), timestamp_at(), 3.0),
        (2, 7, "rtt", timestamp_at(), timestamp_at(), 5.0),
    )
    given("reading_fixes", (1, 2, timestamp_at(), "void"))
    command = "correct-means --input @readings --fixes @reading_fixes --store @ledger"
    run(f"{command} --url {database.url} --table t")
    assert_same_rows(database.read("t"), [(7, "rtt", 1, 3.0)])


def test_edit_mesh_updates_stored_mesh(run, given):
    given("mesh", (1, 0, 1, 2, 3))
    given("mesh_edits", (1, 2, timestamp_at(), "put", 0, 2, 3, 4))
    run("store-mesh --input @mesh --store @store")
    run("edit-mesh --input @mesh_edits --store @store")
    [mesh_df] = run("export --store @store --table mesh --output @out", "out")
    assert_same_rows(mesh_df.select("tri_id", "color"), [(1, 0), (2, 1)])


def test_attribute_logs_enriches_lines_with_users(run, given):
    given(
        "log_lines", (1, "log", timestamp_at(), "1.1.1.1 2.2.2.2 0 2025-03-04T00:00:00")
    )
    given("flows", (1, timestamp_at(), timestamp_at(), 42, "1.1.1.1"))
    for _ in range(2):
        [lines_df] = run(
            "attribute-logs --input @log_lines --flows @flows --output @out", "out"
        )
        assert_same_rows(
            lines_df,
            [(1, "1.1.1.1", "2.2.2.2", timestamp_at(days=1), 42, timestamp_at())],
        )


def test_explain_means_overwrites_table_on_rerun(run, given, database):
    given(
        "readings",
        (1, 7, "rtt", timestamp_at(), timestamp_at(), 1.0),
        (2, 7, "rtt", timestamp_at(days=1), timestamp_at(), 3.0),
    )
    for _ in range(2):
        run(f"explain-means --input @readings --url {database.url} --table t")
    assert_same_rows(
        database.read("t").select("day", "level_effect"),
        [(timestamp_at(days=1).date(), 2.0)],
    )


def test_triangulate_and_outline_mesh(run, given):
    given("shapes", (1, 0, 0, 0, 1, 1, 0), (2, 1, 1, None, 5, 0, 0))
    [mesh_df] = run("triangulate --input @shapes --output @out", "out")
    assert_same_rows(mesh_df.drop("color"), [(0, 0, 0, 1, 1, 1), (0, 0, 1, 0, 1, 1)])
    given("mesh", (1, 0, 1, 2, 4), (2, 0, 1, 3, 4))
    given("mesh_vertices", (1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1))
    [outline_df] = run(
        "outline-mesh --input @mesh --vertices @mesh_vertices --output @out", "out"
    )
    assert_same_rows(outline_df.select("a", "b"), [(1, 2), (2, 4), (3, 4), (1, 3)])


def test_predict_after_retraining(run, given):
    given(
        "flows",
        *(
            (i, timestamp_at(), timestamp_at(), None, "1.1.1.1", f"2.2.2.{i}")
            for i in range(3)
        ),
    )
    for _ in range(2):
        run("train --kind source-clusters --input @flows --model @model")
    command = (
        "predict --kind source-clusters --input @flows --model @model --output @out"
    )
    assert_same_rows(
        run(command, "out")[0].select("src_ip", "cluster"), [("1.1.1.1", 0)]
    )


def test_queries_are_listed_and_run_by_name(run, capsys):
    run("list-queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *all_queries()
    ]
    [mean_df] = run(
        f"query --name mean_global --input {data_dir('sf0.001')} --output @out", "out"
    )
    assert mean_df.columns == ["n", "mean"] and mean_df.count() == 1


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in docs_text] == []


def test_share_pairs_pseudonymizes_addresses_deterministically_per_key(
    run, given, tmp_path
):
    pairs = [("10.0.0.1", "10.0.0.2")] * 2 + [
        ("10.0.0.2", "10.0.0.2"),
        ("host", "10.0.0.1"),
    ]
    given("flows", *({"src_ip": src, "dst_ip": dst} for src, dst in pairs))
    alias_pairs = []
    # Dummy keys, used only in this test.
    for key in ("first key", "second key", "first key"):
        (tmp_path / "key").write_text(key)
        [export_df] = run(
            "share-pairs --input @flows --output @out --key-file @key", "out"
        )
        assert export_df.columns == ["src_alias", "dst_alias", "n"]
        self_loop, pair = export_df.orderBy("n").collect()
        assert (self_loop.n, pair.n) == (
            1,
            2,
        ) and self_loop.src_alias == self_loop.dst_alias == pair.dst_alias
        alias_pairs.append(pair[:2])
    assert pairs[0] != alias_pairs[0] == alias_pairs[2] != alias_pairs[1]
    (tmp_path / "key").write_text("")
    with pytest.raises(ValueError, match="key is empty"):
        run("share-pairs --input @flows --output @out --key-file @key")


def test_simplify_mesh_overwrites_both_tables_on_rerun(run, given):
    given("mesh", (1, None, 1, 2, 3, 7), (2, None, 4, 3, 2, 8), (3, None, 1, 4, 2, 9))
    given("mesh_vertices", (1, -1, 0), (2, 0, 0), (3, 0, 8), (4, -8, 3))
    command = "simplify-mesh --input @mesh --vertices @mesh_vertices --output @out"
    triangles_df, vertices_df = run(
        f"{command} --spacing 1", "out/triangles", "out/vertices"
    )
    assert (triangles_df.count(), vertices_df.count()) == (3, 4)
    triangles_df, vertices_df = run(command, "out/triangles", "out/vertices")
    assert_same_rows(triangles_df, [(1, None, 7, 1, 2, 3)])
    assert_same_rows(
        vertices_df, [(None, 1, -4.5, 1.5), (None, 2, 0.0, 0.0), (None, 3, 0.0, 8.0)]
    )
