"""Store a tokenized corpus in ascending `doc_id` order, as one wavelet matrix per shard.

`shards/` holds one single-row, zstd-compressed Parquet file per shard: the matrix, its document ids
and lengths, its partition of the sorted corpus (`part`) and its `offset` within that partition.
`parts/` is written last and records each partition's start offset. The same files support document
decoding, range reads, token counts and occurrence lookups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import broadcast_if_small, doc_id, text_key, sanitize_text
from shoptrail.llm.kernels.encoding import Encoder, encoder_for
from shoptrail.llm.kernels.wavelet_matrix import WaveletMatrix
from shoptrail.llm.kernels.words import to_list_array, run_starts
from shoptrail.llm.workers import Columns, map_partitions

_SHARD_SCHEMA = """part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,
    alphabet array<int>, planes binary"""
_PART_SCHEMA = "part int, part_start long, part_tokens long"


@dataclass(frozen=True)
class Shard:
    """Complete documents whose tokens are stored in `matrix`, beginning at corpus offset `start`."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    @property
    def doc_starts(self) -> np.ndarray:
        """The corpus offset of each document's first token."""
        return self.start + run_starts(self.lengths)


class TokenStore:
    """A directory of token shards on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 1,
        shard_tokens: int = 2**20,
    ) -> "TokenStore":
        """Tokenize each document in full, append `end_id`, and write. The store must not exist yet.

        A shard is closed after the document that brings it to `shard_tokens`. Null text is treated
        as empty and encodes to just `end_id`. Null document ids sort first; rows with duplicate ids
        are all stored, ordered by `text_key`. Empty input produces an empty store. Other columns
        are ignored.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer_broadcast = self._spark.sparkContext.broadcast(tokenizer_json)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            encoded = _encode(batches, encoder_for(tokenizer_broadcast.value), end_id)
            return _build_shard_rows(
                encoded, TaskContext.get().partitionId(), shard_tokens
            )

        sorted_docs = (
            docs.select(doc_id(), text_key(), "text")
            .repartitionByRange("doc_id", "text_key")
            .sortWithinPartitions("doc_id", "text_key")
            .select("doc_id", sanitize_text())
        )
        writer = map_partitions(sorted_docs, build_shards, _SHARD_SCHEMA).write
        writer.options(maxRecordsPerFile=1, compression="zstd").parquet(
            f"{self.path}/shards"
        )
        # One row per shuffle partition, regardless of corpus size.
        parts = (
            self._shards().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        start_sql = "sum(part_tokens) OVER (ORDER BY part) - part_tokens AS part_start"
        parts.selectExpr("part", start_sql, "part_tokens").write.parquet(
            f"{self.path}/parts"
        )
        return self

    def map_shards(
        self, func: Callable[[Shard], Columns], schema: str, where: str = "true"
    ) -> DataFrame:
        """Apply `func` to each shard whose stored columns match the `where` predicate."""

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start, size, doc_ids, lengths, alphabet, planes in zip(
                    *batch.columns
                ):
                    matrix = WaveletMatrix(
                        size.as_py(), alphabet.values.to_numpy(), planes.as_py()
                    )
                    doc_lengths = lengths.values.to_numpy()
                    yield func(
                        Shard(start.as_py(), doc_ids.values, doc_lengths, matrix)
                    )

        shards = (
            self._shards().filter(where).join(broadcast_if_small(self._parts()), "part")
        )
        columns = (
            "part_start + offset AS start",
            "n_tokens",
            "doc_ids",
            "lengths",
            "alphabet",
        )
        return map_partitions(
            shards.selectExpr(*columns, "planes"), process_partition, schema
        )

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `start` (corpus token offset) and token `ids` of every document."""

        def decode(shard: Shard) -> Columns:
            return (
                shard.doc_ids,
                shard.doc_starts,
                to_list_array(shard.matrix.decode(), shard.lengths),
            )

        return self.map_shards(decode, "doc_id long, start long, ids array<int>")

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return `place` and `token_id` for [`start`, `stop`), reading only overlapping shards."""

        def read_range(shard: Shard) -> Columns:
            positions = np.arange(
                max(start, shard.start), min(stop, shard.start + shard.matrix.size)
            )
            return positions, shard.matrix.access(positions - shard.start)

        overlaps_range = (
            f"part_start < {stop:d} AND part_start + part_tokens > {start:d}"
        )
        predicates = [
            f"part = {part} AND offset < {stop - part_start} AND offset + n_tokens > {start - part_start}"
            for part, part_start, _ in self._parts().filter(overlaps_range).collect()
        ]
        return self.map_shards(
            read_range, "place long, token_id int", " OR ".join(predicates) or "false"
        )

    def count(self, token_id: int) -> int:
        """Count a token's occurrences using wavelet matrix rank queries, without decoding."""
        shard_counts = self.map_shards(
            lambda shard: [[shard.matrix.rank(token_id, shard.matrix.size)]],
            "n long",
            f"array_contains(alphabet, {token_id:d})",
        )
        return shard_counts.selectExpr("coalesce(sum(n), 0)").first()[0]

    def occurrences(self, token_id: int) -> DataFrame:
        """Find each occurrence's `doc_id` and corpus position (`place`) using select queries."""

        def locate(shard: Shard) -> Columns:
            positions = shard.start + shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.doc_starts, positions, "right") - 1
            return shard.doc_ids.take(doc_indices), positions

        contains_token = f"array_contains(alphabet, {token_id:d})"
        return self.map_shards(locate, "doc_id long, place long", contains_token)

    def _shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _parts(self) -> DataFrame:
        return self._spark.read.schema(_PART_SCHEMA).parquet(f"{self.path}/parts")


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        token_ids, counts = encoder.encode(batch["text"])
        terminated_ids = np.insert(token_ids, np.cumsum(counts), end_id)
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(terminated_ids, np.cumsum(counts + 1))
        )


def _build_shard_rows(
    encoded: Iterator[tuple[int | None, np.ndarray]],
    partition_id: int,
    shard_tokens: int,
) -> Iterator[Columns]:
    offset = 0
    while True:
        doc_ids, doc_tokens, size = [], [], 0
        for document_id, token_ids in encoded:
            doc_ids.append(document_id)
            doc_tokens.append(token_ids)
            if (size := size + len(token_ids)) >= shard_tokens:
                break
        if not size:
            return
        matrix = WaveletMatrix.build(np.concatenate(doc_tokens))
        row = (
            partition_id,
            offset,
            size,
            doc_ids,
            list(map(len, doc_tokens)),
            matrix.alphabet,
            matrix.content,
        )
        yield [[value] for value in row]
        offset += size
