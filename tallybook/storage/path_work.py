"""Run file operations over a DataFrame of paths: on executors if they can access the storage, else on the driver."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.storage.files import ArrowStorage, Storage
from tallybook.storage.scratch import materialize

# Maximum number of concurrent storage requests from the driver.
_DRIVER_THREADS = 16

# The driver processes this many paths at a time, and flushes its results once this many rows are buffered.
_ROWS_AT_ONCE = 50_000

PathMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_paths(
    storage: Storage, paths_df: DataFrame, mapper: PathMapper, schema: str
) -> DataFrame:
    """Like ``mapInArrow``, for a ``mapper`` that accesses ``storage``. Evaluation may be lazy.

    Driver memory usage does not grow with the number of input paths or output rows.
    """
    if isinstance(storage, ArrowStorage):
        return paths_df.mapInArrow(mapper, schema)

    def to_dataframe(batches: list[pa.RecordBatch]) -> DataFrame:
        table = (
            pa.Table.from_batches(batches).combine_chunks()
            if batches
            else to_arrow_schema(output_schema).empty_table()
        )
        return paths_df.sparkSession.createDataFrame(table, output_schema)

    output_schema = StructType.fromDDL(schema)
    flushed_dfs = []
    buffer = []
    for batch in filter(len, _map_on_driver(paths_df, mapper)):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_AT_ONCE:
            flushed_dfs.append(materialize(to_dataframe(buffer)))
            buffer = []
    return reduce(DataFrame.union, flushed_dfs, to_dataframe(buffer))


def _map_on_driver(paths_df: DataFrame, mapper: PathMapper) -> Iterator[pa.RecordBatch]:
    """Run ``mapper`` in a thread pool with backpressure: workers advance only once all pending batches are consumed."""
    input_schema = to_arrow_schema(paths_df.schema)
    with ThreadPoolExecutor(_DRIVER_THREADS) as pool:
        for rows in batched(
            (row.asDict() for row in paths_df.toLocalIterator(True)), _ROWS_AT_ONCE
        ):
            shards = (
                list(rows[index::_DRIVER_THREADS])
                for index in range(min(len(rows), _DRIVER_THREADS))
            )
            active_workers = [
                mapper(iter([pa.RecordBatch.from_pylist(shard, input_schema)]))
                for shard in shards
            ]
            while active_workers:
                batches = list(
                    pool.map(lambda worker: next(worker, None), active_workers)
                )
                active_workers = [
                    worker
                    for worker, batch in zip(active_workers, batches)
                    if batch is not None
                ]
                yield from (batch for batch in batches if batch is not None)
