"""Count events per cell of a large matrix, where one Spark row per cell would be too expensive."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.workers import Columns, map_partitions

_CELLS_PER_BLOCK = 2**20
_MAX_BUFFERED_EVENTS = 2**22


def count_cells(
    df: DataFrame,
    extract_indices: Callable[
        [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    shape: tuple[int, int],
    finalize_block: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Count events per cell of a matrix with the given `shape`.

    `extract_indices` yields arrays of row and column indices for each batch. Matrix rows are
    assigned round-robin to blocks of bounded size. Tasks pre-aggregate and compress their counts
    before shuffling by block, and `finalize_block` converts each block's row indices and totals
    to rows of `schema`.
    """
    n_rows, n_cols = shape
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = min(max(n_rows * n_cols // _CELLS_PER_BLOCK + 1, n_partitions), n_rows)
    block_size = -(-n_rows // n_blocks) * n_cols
    # Cell IDs are contiguous within each block and use the smallest dtype that fits them.
    cell_dtype = np.min_scalar_type(n_blocks * block_size)

    def encode_blocks(cell_ids: np.ndarray) -> Columns:
        cell_ids.sort()
        boundaries = np.searchsorted(
            cell_ids, (np.arange(1, n_blocks) * block_size).astype(cell_dtype)
        )
        ids_by_block = {
            block: ids
            for block, ids in enumerate(np.split(cell_ids, boundaries))
            if len(ids)
        }
        encoded_blocks = [
            _delta_encode_cells(ids - block * block_size)
            for block, ids in ids_by_block.items()
        ]
        payloads = [
            pa.compress(encoded, "zstd", asbytes=True) for encoded in encoded_blocks
        ]
        return (
            list(ids_by_block),
            [encoded.nbytes for encoded in encoded_blocks],
            payloads,
        )

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        row_in_block, block = np.divmod(np.arange(n_rows), n_blocks)
        row_offsets = (block * block_size + row_in_block * n_cols).astype(cell_dtype)
        buffer = []
        for batch in batches:
            buffer += [
                row_offsets[rows] + cols.astype(cell_dtype)
                for rows, cols in extract_indices(batch)
            ]
            if sum(map(len, buffer)) >= _MAX_BUFFERED_EVENTS:
                yield encode_blocks(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield encode_blocks(np.concatenate(buffer))

    def merge_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (record for batch in batches for record in batch.to_pylist())
        for block, block_records in groupby(records, lambda record: record["block"]):
            row_indices = np.arange(block, n_rows, n_blocks)
            totals = np.zeros(len(row_indices) * n_cols)
            for record in block_records:
                encoded = np.frombuffer(
                    pa.decompress(record["content"], record["size"], "zstd"), "u4"
                )
                deltas, counts = encoded.reshape(2, -1)
                totals[np.cumsum(deltas)] += counts
            yield finalize_block(row_indices, totals.reshape(-1, n_cols))

    partials = map_partitions(
        df, compute_partial_counts, "block long, size long, content binary"
    )
    return map_partitions(
        partials.repartition("block").sortWithinPartitions("block"),
        merge_partial_counts,
        schema,
    )


def _delta_encode_cells(cell_ids: np.ndarray) -> np.ndarray:
    """Encode sorted cell IDs as the deltas between distinct IDs and the count of each ID."""
    run_ends = np.flatnonzero(np.append(cell_ids[1:] != cell_ids[:-1], True))
    return np.array(
        [np.diff(cell_ids[run_ends], prepend=0), np.diff(run_ends, prepend=-1)],
        np.uint32,
    )
