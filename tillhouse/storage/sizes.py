"""Estimate a DataFrame's input size from its source files, without executing it."""

from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from tillhouse.storage.files import HadoopFileSystem

# Up to this size, a shuffle is faster than the extra jobs needed to avoid it.
LARGE_ABOVE_BYTES = 2**23
ROLLUP_BYTES_PER_TASK = 2**22


def iter_file_sizes(rows: DataFrame) -> Iterator[int]:
    """Yield the size in bytes of each input file of ``rows``."""
    file_systems = {}
    for uri in rows.inputFiles():
        fs_key, path = urlsplit(uri)[:2], unquote(uri)
        if fs_key not in file_systems:
            file_systems[fs_key] = HadoopFileSystem(rows.sparkSession, path)
        yield file_systems[fs_key].size_of(path)


def is_large(rows: DataFrame) -> bool:
    return any(total > LARGE_ABOVE_BYTES for total in accumulate(iter_file_sizes(rows)))


def estimate_aggregation_tasks(rows: DataFrame) -> int:
    """Estimate the task count that keeps task size bounded for an aggregation with about one group per row."""
    min_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_tasks, sum(iter_file_sizes(rows)) // ROLLUP_BYTES_PER_TASK)
