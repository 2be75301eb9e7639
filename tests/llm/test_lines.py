"""Test line deduplication against a reference implementation in plain Python."""

import random
from collections import Counter

from tallymesh.llm.frames import WHITESPACE
from tallymesh.llm.lines import dedup_lines, drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_no_python_udfs,
    collect_and_check_passthrough,
    create_documents_df,
)
from tests.support.rows import assert_same_rows

COLUMNS = "doc_id", "n_lines", "n_dropped", "kept_text"


def brute_force(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(WHITESPACE))

    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    doc_counts = Counter(
        key
        for _, text in distinct_docs
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_matches_brute_force_with_skew_edge_cases_and_long_text(cramped):
    rng = random.Random(1)
    variants = ["Home", " HOME\t", "home\r", "", " ", "Été", "été", "\u00a0home"]
    rows = [
        (
            i,
            "\n".join(
                rng.choice([*variants, f"line {rng.randrange(40)}"]) for _ in range(8)
            ),
        )
        for i in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (500, "\n".join(f"home\nown {i}" for i in range(60_000)))]
    result = dedup_lines(create_documents_df(cramped, rows), 5)
    assert_no_python_udfs(result)
    assert_same_rows(
        collect_and_check_passthrough(result, *COLUMNS), brute_force(rows, 5)
    )


def test_threshold_counts_distinct_documents_not_lines_or_rows(spark):
    rows = [(1, "a\na\na\nb"), (1, "a\na\na\nb"), (2, "A\nb"), (3, "b\n"), (4, None)]
    result = drop_common_lines(create_documents_df(spark, rows), 3)
    expected = [(1, "a\na\na"), (1, "a\na\na"), (2, "A"), (3, ""), (4, None)]
    assert_same_rows(collect_and_check_passthrough(result, "doc_id", "text"), expected)


def test_output_column_overwrites_input_column_of_same_name(spark):
    docs = create_documents_df(spark, [(1, "a")]).withColumnRenamed("n", "N_LINES")
    assert dedup_lines(docs).select("n_lines").first() == (1,)
