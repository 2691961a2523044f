"""Map and sum operations over a table of vectors, processed in row blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tricurve.functions.matrices import from_matrix, to_matrix

_BLOCK_ROWS = 256
_STRIPE_VALUES = 1 << 16


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, _BLOCK_ROWS)
    )


def map_blocks(
    df: DataFrame,
    array_cols: Sequence[str],
    func: Callable[..., dict],
    output_fields: str,
) -> DataFrame:
    """Replace ``array_cols`` with ``output_fields`` by calling ``func`` on each block, with one matrix per column."""
    passthrough_cols = {
        name: dtype for name, dtype in df.dtypes if name not in array_cols
    }

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches):
            computed_cols = func(*(to_matrix(block[name]) for name in array_cols))
            yield pa.record_batch(
                {name: block[name] for name in passthrough_cols} | computed_cols
            )

    return df.mapInArrow(
        map_partition,
        ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in passthrough_cols.items()),
                output_fields,
            ]
        ),
    )


def sum_blocks(
    vectors: DataFrame,
    agg_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``agg_func(block)``, an array of the given ``shape``, over all blocks of a table of vectors.

    Each task computes a partial sum and splits it into stripes. Each stripe is then reduced by one task as its
    partial sums stream in, so only the final total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                agg_func(to_matrix(block["vec"]))
                for block in _split_into_blocks(batches)
            ),
            np.zeros(shape),
        ).ravel()
        for start in range(0, len(total), _STRIPE_VALUES):
            yield pa.record_batch(
                {
                    "start": [start],
                    "part": from_matrix(total[None, start : start + _STRIPE_VALUES]),
                }
            )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            to_matrix(batch["part"]).sum(axis=0, keepdims=True) for batch in batches
        )
        yield pa.record_batch({"start": [key[0].as_py()], "part": from_matrix(total)})

    schema = "start bigint, part array<double>"
    partial_sums = vectors.select("vec").mapInArrow(sum_partition, schema)
    stripes = (
        partial_sums.groupBy("start")
        .applyInArrow(sum_stripe, schema)
        .toArrow()
        .sort_by("start")
    )
    return (
        stripes["part"].combine_chunks().flatten().to_numpy().reshape(shape)
        if len(stripes)
        else np.zeros(shape)
    )
