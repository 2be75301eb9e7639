"""Running counts of IP address pairs over a stream of log files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from tallymesh.jobs.pairs import count_log_lines
from tallymesh.sources.files import select_lines_with_file_name
from tallymesh.sources.replay import write_line_files
from tallymesh.sources.store import Store, Table
from tallymesh.streaming.base import StoreJob

PAIR_COUNTS = Table(
    "pair_counts",
    "src_ip STRING, dst_ip STRING, n BIGINT",
    hashed_by="src_ip, dst_ip",
    combine="SELECT src_ip, dst_ip, sum(n) AS n FROM {rows} GROUP BY ALL",
)


class PairCounts(StoreJob):
    """Count IP pairs in incoming text logs, writing rejected lines under ``quarantine``.

    The counts never expire, so they are persisted in a table rather than in streaming state.
    """

    schema = "value STRING"

    def source(self, reader: DataStreamReader) -> DataFrame:
        return select_lines_with_file_name(reader.text(self.landing))

    def write_files(self, df: DataFrame, path: str, *partition_by: str) -> None:
        write_line_files(df, path, *partition_by)

    def absorb(self, batch: DataFrame, batch_id: int, store: Store) -> None:
        counts = count_log_lines(batch, f"{self.folder}/quarantine/batch={batch_id}")
        store.append(PAIR_COUNTS, counts)

    def result(self) -> DataFrame:
        return self.store().read(PAIR_COUNTS)
