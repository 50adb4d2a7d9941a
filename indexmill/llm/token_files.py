"""Store a corpus as one entropy-coded sequence of token ids, in files that tasks can read in parallel.

A token directory contains two Parquet tables, so Spark can commit it on any storage system:

* ``blocks`` has one row per block of about a million ids (see ``rans``), with its document ids and
  lengths, its frequency table, its ``part`` and its ``offset`` within that part. A part is a range
  partition on doc_id. Up to about 16 adjacent blocks share a frequency table computed from
  all of their ids, which Parquet's dictionary encoding stores only once.
* ``parts`` holds each partition's start offset in the full sequence. It is written last.

Texts are shuffled once and tokenized once, and uncompressed ids exist only within a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from indexmill.llm.arrays import lengths_to_offsets, batch_slices
from indexmill.llm.rans import RansCoder
from indexmill.llm.texts import limit_arrow_batches, cache_per_worker
from indexmill.llm.token_ids import cached_tokenizer
from indexmill.llm.unit_cache import UnitCache

_BLOCK = pa.schema(
    {
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "coded": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_BLOCKS_PER_TABLE = 16


class _UncompressedBlock(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 3 << 20,
) -> None:
    """Tokenize ``documents`` (doc_id, text) and write the ids, by ascending doc_id, to the new directory ``path``.

    ``end_id`` is appended to each document, so a null or empty text yields only that id. Every row is
    written: null doc_ids sort first, and ties are broken by text hash. Each block contains whole
    documents, with about ``block_bytes`` of text in total. Empty input produces no blocks.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    limit_arrow_batches(documents.sparkSession)
    tokenizer = cache_per_worker(cached_tokenizer, Path(tokenizer_path).read_bytes())
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    order = "doc_id", xxhash64("text")
    encode = partial(_encode_part, tokenizer, end_id, block_bytes)
    blocks = (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, from_arrow_schema(_BLOCK))
    )
    blocks.withColumn("part", spark_partition_id()).write.parquet(
        f"{path}/blocks", compression="none"
    )

    sizes = (
        _read_blocks(documents.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sizes.selectExpr(
        "part", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS start"
    ).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's doc_id, ``start`` offset in the sequence, n_tokens and ``ids`` (little-endian int32).

    If ``id_range`` is given, only documents in that inclusive doc_id range are decoded, starting
    from the nearest checkpoint. A corrupt block fails the job.
    """
    # Small enough to broadcast: one row per write task.
    parts = broadcast(
        spark.read.schema("part int, start bigint").parquet(f"{path}/parts")
    )
    blocks = _read_blocks(spark, path).join(parts, "part")
    if id_range:
        blocks = blocks.where(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    blocks = blocks.selectExpr(
        "start + offset AS start", "doc_ids", "lengths", "frequencies", "coded"
    )
    return blocks.mapInArrow(
        partial(_decode_blocks, id_range), from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK).add("part", "integer")).parquet(
        f"{path}/blocks"
    )


def _encode_part(
    tokenizer: Callable[[], UnitCache],
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    uncompressed_blocks = (
        _tokenize_block(batch[row_slice], tokenizer(), end_id)
        for batch in batches
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        )
    )
    offset = 0
    while block_group := list(islice(uncompressed_blocks, _BLOCKS_PER_TABLE)):
        n_symbols = max(int(block.ids.max()) for block in block_group) + 1
        coder = RansCoder.for_counts(
            sum(np.bincount(block.ids, minlength=n_symbols) for block in block_group)
        )
        for doc_ids, lengths, ids in block_group:
            id_range = pc.min(doc_ids).as_py(), pc.max(doc_ids).as_py()
            row = (
                offset,
                len(ids),
                *id_range,
                doc_ids,
                lengths,
                coder.table,
                coder.encode(ids),
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCK)
            offset += len(ids)


def _tokenize_block(
    documents: pa.RecordBatch, tokenizer: UnitCache, end_id: int
) -> _UncompressedBlock:
    ids, offsets = tokenizer.encode(documents["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    # Copy the doc_ids so they do not keep the whole batch of texts in memory.
    doc_ids = pa.concat_arrays([documents["doc_id"]])
    return _UncompressedBlock(
        doc_ids, np.diff(offsets) + 1, ids.astype(np.min_scalar_type(ids.max()))
    )


def _decode_blocks(
    id_range: tuple[int, int] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = None
    for start, doc_ids, lengths, frequencies, encoded in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        if coder is None or coder.table != frequencies.as_py():
            coder = RansCoder(frequencies.as_py())
        doc_ids = doc_ids.values
        offsets = lengths_to_offsets(lengths.values.to_numpy())
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            low = doc_ids.null_count + np.searchsorted(
                non_null_ids, id_range[0], "left"
            )
            high = max(
                doc_ids.null_count
                + np.searchsorted(non_null_ids, id_range[1], "right"),
                low,
            )
            doc_ids = doc_ids[low:high]
            offsets = offsets[low : high + 1]
        ids = coder.decode(encoded.as_py(), int(offsets[0]), int(offsets[-1]))
        buffers = None, pa.py_buffer(4 * (offsets - offsets[0])), pa.py_buffer(ids)
        packed = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers).cast(
            pa.binary()
        )
        yield pa.record_batch(
            [doc_ids, start.as_py() + offsets[:-1], np.diff(offsets), packed],
            schema=_DOCUMENT_SCHEMA,
        )
