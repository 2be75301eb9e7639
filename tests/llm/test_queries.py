"""Test the built-in corpus queries and the pipeline on standard, edge-case and empty tables."""

import itertools
import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymesh.llm import queries, queries_sql
from tallymesh.sources.tables import table_path
from tests.llm import (
    test_decontamination,
    test_lines,
    test_mixing,
    test_neighbours,
    test_simhash,
    test_whitening,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    sha256,
)
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_secret_scan import find_rule_matches
from tests.support.rows import (
    create_arrow_table,
    assert_same_rows,
    assert_same_table,
    to_tuples,
)
from tests.support.sessions import data_dir

REFERENCE_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.common_lines: queries_sql.COMMON_LINES_SQL,
    queries.best_matching_documents: queries_sql.BEST_MATCHING_DOCUMENTS_SQL,
}
QUERIES = [
    corpus_pipeline.run,
    *REFERENCE_SQL,
    queries.near_copy_groups,
    queries.token_round_trip,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.secret_spans,
    queries.source_mix,
    queries.whitened_embeddings,
]
PASSAGE = generate_text(random.Random(13), 30)
NEAR_DUPLICATES = [(i, f"Home\n{PASSAGE} {i}\n") for i in range(12)]
EDGE_CASE_DOCS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATES,
    (20, "Home\nIt is not in any benchmark."),
]
SOURCES = itertools.cycle(["web", None, "Web", "books"])
EDGE_CASE_TABLES = {
    "documents": (
        f"{DOCS_SCHEMA}, source STRING",
        [(*row, next(SOURCES)) for row in EDGE_CASE_DOCS],
    ),
    "benchmark": (
        "item_id BIGINT, text STRING",
        [(9, PASSAGE), (10, PASSAGE), *EDGE_CASE_ROWS],
    ),
    "pages": ("page_id BIGINT, html STRING, url STRING", EDGE_CASE_ROWS),
    "embeddings": ("vec_id BIGINT, embedding ARRAY<FLOAT>", [(0, [1.0]), (1, [3.0])]),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    temp_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")}
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows), table_path(temp_dirs["odd"], name)
        )
        pq.write_table(
            create_arrow_table(schema, []), table_path(temp_dirs["empty"], name)
        )
    return {"standard": data_dir("sf0.001"), **temp_dirs}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run every query on every dataset concurrently, since each leaves most cores idle."""

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            (q, tables): pool.submit(run_query, q, tables)
            for q in QUERIES
            for tables in folders
        }
    return lambda query, tables: futures[query, tables].result()


def read_table_rows(folder, name, *columns):
    return to_tuples(pq.read_table(table_path(folder, name), columns=list(columns)))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(results, query):
    assert results(query, "empty").num_rows == 0
    assert (
        results(query, "empty").schema.types == results(query, "standard").schema.types
    )
    assert results(query, "odd").num_rows > 0


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["standard", "odd"])
def test_query_matches_reference_sql(results, folders, query, tables):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folders[tables], name)}'"
            )
        assert_same_table(
            results(query, tables),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )


@pytest.mark.parametrize("tables", ["standard", "odd"])
def test_queries_without_reference_sql_match_expected_digests(results, folders, tables):
    docs = [
        (i, text or "")
        for i, text in read_table_rows(folders[tables], "documents", "doc_id", "text")
    ]
    encode = build_tiktoken_encoding(queries.load_multilingual_ranks()).encode_ordinary
    assert_same_rows(
        results(queries.token_round_trip, tables),
        [
            (i, len(encode(t)), sha256(",".join(map(str, encode(t)))), sha256(t))
            for i, t in docs
        ],
    )
    assert_same_rows(
        results(queries.near_copy_groups, tables).select(["doc_id", "fingerprint"]),
        [
            (i, f"{test_simhash.reference_simhash(text) % 2**64:016x}")
            for i, text in docs
        ],
    )
    assert_same_rows(
        results(queries.secret_spans, tables).select(["doc_id", "base_sha256"]),
        [
            (
                i,
                sha256(
                    ",".join("{}:{}:{}".format(*s) for s in find_rule_matches(text))
                ),
            )
            for i, text in docs
        ],
    )


def test_embedding_search_meets_recall_threshold(results, folders):
    rows = sorted(
        read_table_rows(folders["standard"], "embeddings", "vec_id", "embedding")
    )
    matrix = np.array([embedding for _, embedding in rows])
    ground_truth = test_neighbours.brute_force(matrix, range(0, len(rows), 100), 10)
    actual = to_tuples(results(queries.nearest_embeddings, "standard"))
    assert test_neighbours.recall(actual, ground_truth) >= 0.95


@pytest.mark.parametrize("tables", ["standard", "odd"])
def test_source_mix_is_within_tolerance_of_targets(results, folders, tables):
    docs = read_table_rows(folders[tables], "documents", "doc_id", "text", "source")
    docs = [(i, len((text or "").encode().split()), source) for i, text, source in docs]
    sizes = Counter()
    sampled_totals = Counter()
    variance = Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = test_mixing.brute_force(sizes, test_mixing.assign_round_robin(sizes))
    rows = to_tuples(results(queries.source_mix, tables))
    assert_same_rows(
        [row[:4] for row in rows], [(i, n, sizes[s], targets[s]) for i, n, s in docs]
    )
    for _, size, source_size, target, sampled_size, n_copies in rows:
        rate = target / source_size
        assert sampled_size == n_copies * size <= 3 * size and abs(n_copies - rate) < 1
        sampled_totals[source_size, target] += sampled_size
        variance[source_size, target] += size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(n - key[1]) <= 4 * math.sqrt(variance[key])
        for key, n in sampled_totals.items()
    )


@pytest.mark.parametrize("tables", ["standard", "odd"])
def test_whitened_embeddings_match_numpy_decomposition(results, folders, tables):
    ids, vectors = zip(
        *sorted(read_table_rows(folders[tables], "embeddings", "vec_id", "embedding"))
    )
    quantized = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    whitened, explained = test_whitening.brute_force(quantized, 8)
    deviations = (
        np.square(len(ids) * quantized - quantized.sum(axis=0)).sum(axis=1).tolist()
    )
    rows = sorted(to_tuples(results(queries.whitened_embeddings, tables)))
    assert_same_rows(
        [(*row[:4], row[5]) for row in rows],
        [
            (vec_id, component, len(ids), deviation, variance_ratio)
            for vec_id, deviation in zip(ids, deviations)
            for component, variance_ratio in enumerate(explained.tolist(), 1)
        ],
    )
    actual = np.array([row[4] for row in rows]).reshape(whitened.shape)
    test_whitening.assert_equal_up_to_sign(actual, whitened)
    assert len({row[6] for row in rows}) == 1 and rows[0][6] < 1e-12


@pytest.mark.parametrize("tables", ["standard", "odd"])
def test_each_stage_processes_full_output_of_previous_stage(
    spark, results, folders, tables
):
    folder = folders[tables]
    stage_rows = [read_table_rows(folder, "documents", "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = create_documents_df(spark, stage_rows[-1]).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes
        rows = collect_and_check_passthrough(result, "doc_id", "text", "n_chars")
        assert all(n_chars == len(text) for _, text, n_chars in rows)
        stage_rows.append([row[:2] for row in rows])
    raw, filtered, stripped, deduplicated, decontaminated = stage_rows
    assert set(filtered) < set(raw)
    line_results = test_lines.brute_force(filtered, 10)
    assert_same_rows(
        stripped, [(row[0], row[3]) for row in line_results if row[3].encode().strip()]
    )
    groups = test_simhash.cluster_by_distance(
        [test_simhash.reference_simhash(t) for _, t in stripped], 2
    )
    assert len(deduplicated) == len(set(groups.values())) < len(stripped)
    benchmark_items = read_table_rows(folder, "benchmark", "item_id", "text")
    overlaps = test_decontamination.brute_force(deduplicated, benchmark_items)
    assert_same_rows(
        decontaminated,
        [row for row, overlap in zip(deduplicated, overlaps) if not overlap[-1]],
    )
    encode = build_tiktoken_encoding(queries.load_multilingual_ranks()).encode_ordinary
    assert_same_rows(
        results(corpus_pipeline.run, tables),
        [
            (doc_id, len(encode(text)), encode(text), True)
            for doc_id, text in decontaminated
        ],
    )


def test_stages_handle_null_blank_and_duplicate_texts(spark, folders):
    blank = [(1, None), (2, ""), (3, " \n")]
    uncommon = [
        (4, "One of a kind."),
        (4, "One of a kind."),
        (None, generate_text(random.Random(2), 50_000)),
    ]
    duplicates = [(10 + i, "A good text.\nIt was copied.") for i in range(10)]
    docs = create_documents_df(spark, blank + uncommon + duplicates)

    def run_stage(stage):
        return collect_and_check_passthrough(
            stage(spark, docs, folders["standard"]), "doc_id", "text"
        )

    assert not set(blank) & set(run_stage(corpus_pipeline.keep_good_documents))
    assert_same_rows(run_stage(corpus_pipeline.strip_common_lines), uncommon)
    assert_same_rows(
        run_stage(corpus_pipeline.keep_one_near_copy),
        [blank[0], *uncommon[1:], duplicates[0]],
    )
    assert_same_rows(
        run_stage(corpus_pipeline.keep_uncontaminated), blank + uncommon + duplicates
    )
    tokens = corpus_pipeline.tokenize(spark, docs, folders["standard"])
    assert_same_rows(
        tokens.filter("n_tokens = 0 OR NOT round_trips").select("doc_id"), [(1,), (2,)]
    )
