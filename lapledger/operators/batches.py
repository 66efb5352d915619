"""NumPy-based batch aggregation, for matrix sums that would need hundreds of SQL aggregates."""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial aggregates collected to the driver.
MAX_PARTIALS = 64
# Partial aggregates with more elements than this in total are merged into one before collection.
MAX_PARTIAL_ELEMENTS = 100_000


def aggregate_batches(
    df: DataFrame,
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    num_partitions: int | None = None,
    partial_size: int = 0,
) -> np.ndarray | None:
    """Aggregate each Arrow batch on its executor and merge the results. Return None for empty input.

    ``aggregate_fn`` receives a float matrix with nulls as NaN. If ``df`` is known to have few
    partitions, pass ``num_partitions`` to skip the intermediate merge. For large partial aggregates,
    pass their element count as ``partial_size`` so the final merge also runs on an executor.
    The task functions are closures, so executors need not have this package installed.
    """

    def merge_and_serialize(partials: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = reduce(
            lambda acc, x: x if acc is None else merge_fn(acc, x), partials, None
        )
        if total is not None:
            buffer = io.BytesIO()
            np.save(buffer, total)
            yield pa.record_batch({"summary": [buffer.getvalue()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tensors = (
            batch.to_tensor(null_to_nan=True) for batch in batches if batch.num_rows
        )
        return merge_and_serialize(
            aggregate_fn(np.asarray(tensor.to_numpy(), dtype=float))
            for tensor in tensors
        )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.load(io.BytesIO(cell.as_py()))
            for batch in batches
            for cell in batch["summary"]
        )

    def repartition_and_merge(num_tasks: int, partials_df: DataFrame) -> DataFrame:
        return partials_df.repartition(num_tasks).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), "summary binary"
        )

    partials_df = df.mapInArrow(aggregate_partition, "summary binary")
    if num_partitions is None or num_partitions > MAX_PARTIALS:
        num_partitions = min(
            MAX_PARTIALS, df.sparkSession.sparkContext.defaultParallelism
        )
        partials_df = repartition_and_merge(num_partitions, partials_df)
    if num_partitions > 1 and num_partitions * partial_size > MAX_PARTIAL_ELEMENTS:
        partials_df = repartition_and_merge(1, partials_df)
    partials = list(deserialize(partials_df.toArrow().to_batches()))
    return reduce(merge_fn, partials) if partials else None
