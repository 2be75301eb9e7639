"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from tallymesh.models import (
    forecast,
    hostile_flows,
    link_prediction,
    pair_anomalies,
    source_clusters,
)
from tallymesh.operators.graph.simple import Graph
from tallymesh.queries import learning
from tallymesh.sources.tables import load_table, table_path
from tests.support import properties
from tests.support.rows import assert_same_rows, timestamp_at, create_df, to_tuples
from tests.support.scratch import scratch_writes
from tests.support.sessions import data_dir, connect_duckdb


@pytest.mark.parametrize("name", ["hostile_flow_scores", "triangle_closure_prediction"])
def test_held_out_accuracy_at_larger_scale_factor(spark, name):
    rows = to_tuples(getattr(learning, name)(spark, data_dir("sf0.1")).toArrow())
    with connect_duckdb(data_dir("sf0.1")) as connection:
        getattr(properties, name)(rows, lambda sql: connection.execute(sql).fetchall())


def test_forecast_outperforms_mean_baseline(spark):
    error_ratio_df = learning.reading_forecast(spark, data_dir("sf0.1")).selectExpr(
        "sum(abs(predicted - val)) / sum(abs(baseline - val))"
    )
    assert error_ratio_df.first()[0] <= 0.8


@pytest.mark.parametrize(
    ("name", "table", "moment", "hours", "column", "output"),
    [
        (
            "hostile_flow_scores",
            "flows",
            "received_at",
            96,
            "hostile",
            ["flow_id", "score"],
        ),
        (
            "reading_forecast",
            "readings",
            "measured_at",
            72,
            "val",
            ["reading_id", "predicted"],
        ),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, tmp_path, name, table, moment, hours, column, output
):
    holdout_predicate = (
        f"{moment} >= (SELECT max(received_at) - INTERVAL {hours} HOUR FROM {table})"
    )
    flip_targets_sql = f"SELECT * REPLACE (if({holdout_predicate}, 1 - {column}, {column}) AS {column}) FROM {table}"
    with connect_duckdb(data_dir("sf0.01")) as connection:
        pq.write_table(
            connection.sql(flip_targets_sql).to_arrow_table(),
            table_path(str(tmp_path), table),
        )
    query = getattr(learning, name)
    assert_same_rows(
        *(query(spark, d).select(output) for d in (data_dir("sf0.01"), str(tmp_path)))
    )


def test_forecast_learns_daily_seasonality_despite_outlier(spark, tmp_path):
    def create_seasonal_df(hours):
        values = [
            (h, 1e6 if h == 40 else 50 + 10 * math.sin(h / 24 * math.tau + 1))
            for h in hours
        ]
        return create_df(
            spark,
            "readings",
            [(h, 1, "m", timestamp_at(hours=h), timestamp_at(), v) for h, v in values],
        )

    forecast.train(create_seasonal_df(range(240)), str(tmp_path))
    for row in forecast.predict(
        create_seasonal_df(range(240, 264)), str(tmp_path)
    ).collect():
        assert row.predicted == pytest.approx(row.val, abs=0.6)


def test_new_sources_are_assigned_to_nearest_saved_centroid(spark, tmp_path):
    schema = ", ".join(
        ["src_ip STRING", *(f"{name} DOUBLE" for name in source_clusters.FEATURES)]
    )
    train_df = create_df(spark, schema, [("a", 1.0, 1.0, 1.0), ("b", 9.0, 9.0, 9.0)])
    source_clusters.train(train_df, str(tmp_path), k=2)
    new_sources_df = create_df(
        spark, schema, [("c", 2.0, 0.0, 4.0), ("d", 5.0, 9.0, 7.0)]
    )
    assigned_df = source_clusters.assign(new_sources_df, str(tmp_path))
    assert_same_rows(assigned_df.select("src_ip", "cluster"), [("c", 0), ("d", 1)])


def test_anomaly_score_is_lower_for_destination_seen_in_same_subnet(spark, tmp_path):
    def create_flows_df(pairs):
        return create_df(
            spark, "flows", [(0, None, timestamp_at(), None, *pair) for pair in pairs]
        )

    train_pairs = [
        (f"10.{subnet}.0.{host}", f"10.9.{subnet}.1")
        for subnet in (1, 2)
        for host in range(20)
    ]
    pair_anomalies.train(create_flows_df(train_pairs), str(tmp_path))
    new_pairs = [("10.1.0.99", dst) for dst in ("10.9.1.1", "10.9.2.1", "203.0.113.7")]
    scores_df = pair_anomalies.score(
        create_flows_df([*new_pairs, train_pairs[0]]), str(tmp_path)
    )
    assert to_tuples(scores_df.orderBy("score").select("src_ip", "dst_ip")) == new_pairs


def test_hostile_scores_are_independent_of_history_in_scoring_batch(spark, tmp_path):
    flows_df = load_table(spark, data_dir("sf0.01"), "flows")
    is_recent = flows_df.received_at >= timestamp_at(days=10)
    hostile_flows.train(flows_df.filter(~is_recent), str(tmp_path))
    recent_scores = dict(
        to_tuples(hostile_flows.score(flows_df.filter(is_recent), str(tmp_path)))
    )
    all_scores = dict(to_tuples(hostile_flows.score(flows_df, str(tmp_path))))
    assert recent_scores and recent_scores.items() <= all_scores.items()


def brute_force_top_scores(links_df, model_path):
    arc_scores = defaultdict(dict)
    graph = Graph.from_edges(links_df.toDF("a", "b", "color", "added_at"))
    for via, candidate, score in to_tuples(
        link_prediction.score_arcs(graph, model_path)
    ):
        arc_scores[via][candidate] = score
    expected = []
    for vertex, neighbors in arc_scores.items():
        scores = sum((Counter(arc_scores[via]) for via in neighbors), Counter())
        ranked = sorted(
            scores.keys() - {vertex, *neighbors}, key=lambda v: (-scores[v], v)
        )
        expected += [
            (vertex, rank, candidate) for rank, candidate in enumerate(ranked[:3], 1)
        ]
    return expected


def test_link_predictions_match_brute_force_around_hubs_at_any_depth(
    spark, cramped, tmp_path
):
    rng = Random(0)
    edges = {(-hub, v) for hub in (1, 2, 3) for v in rng.sample(range(400), 300 // hub)}
    edges |= {(v, v + rng.randint(1, 6)) for v in rng.choices(range(150), k=400)}
    rows = [(a, b, 0, timestamp_at(days=rng.randrange(10))) for a, b in sorted(edges)]
    links_df = create_df(spark, "graph_edges", rows)
    link_prediction.train(links_df, str(tmp_path))
    expected = brute_force_top_scores(links_df, str(tmp_path))
    for session, depth in ((cramped, 2), (spark, 1000)):
        links_df = create_df(session, "graph_edges", rows)
        assert_same_rows(
            link_prediction.propose(links_df, str(tmp_path), depth=depth), expected
        )


def test_link_prediction_reuses_candidate_search_for_clients_with_same_servers(
    spark, tmp_path
):
    rng, n_clients, depth = Random(5), 600, 8
    edges = [
        (-server, v) for v in range(n_clients) for server in rng.sample(range(1, 7), 3)
    ]
    edges += [(v, v + 1) for v in range(20)] + [(30, v) for v in range(31, 131)]
    links_df = create_df(
        spark,
        "graph_edges",
        [(*e, 0, timestamp_at(hours=rng.randrange(240))) for e in edges],
    )
    link_prediction.train(links_df, str(tmp_path))
    with scratch_writes() as tables:
        predictions_df = link_prediction.propose(links_df, str(tmp_path), depth=depth)
    assert_same_rows(predictions_df, brute_force_top_scores(links_df, str(tmp_path)))
    assert (
        max(table.n_rows for table in tables)
        <= 2 * len(edges) * depth
        < n_clients**2 / 10
    )
