"""Inspect the scans and shuffles in a query's physical plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def shuffled_bytes(collected_df: DataFrame) -> int:
    """Return the total uncompressed shuffle size. The DataFrame must already have been collected."""
    return sum(_get_plan_metrics(collected_df, "Exchange", "dataSize"))


def planned_shuffles(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle in a DataFrame's physical plan, last shuffle first."""
    return [node.schema().catalogString() for node in _steps(df, "Exchange")]


def scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows read from Parquet. The DataFrame must already have been collected."""
    return sum(_get_plan_metrics(collected_df, "Scan parquet", "numOutputRows"))


def _get_plan_metrics(
    collected_df: DataFrame, operator_name: str, metric: str
) -> Iterator[int]:
    return (
        node.metrics().apply(metric).value()
        for node in _steps(collected_df, operator_name)
    )


def _steps(df: DataFrame, operator_name: str) -> Iterator[JavaObject]:
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name.strip() == operator_name:
            yield node
