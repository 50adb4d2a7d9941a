"""SentencePiece encoding and decoding of columns. Each worker compiles the model once; no shuffle is required."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from indexmill.llm.arrays import lengths_to_offsets, batch_slices
from indexmill.llm.texts import to_list_array, map_texts, cache_per_worker
from indexmill.llm.transducer import PieceTransducer

_BATCH_BYTES = 2 << 20
_BATCH_IDS = 1 << 20


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row of ``documents`` (doc_id, text), returning doc_id, token_ids, n_tokens and ``round_trips``.

    No BOS or EOS tokens are added. Null is treated as an empty string and produces no ids.
    ``round_trips`` is true if decoding reproduces the text. It is false when normalization
    is lossy, for example for a literal U+2581, the model's whitespace marker.
    """
    get_transducer = cache_per_worker(PieceTransducer, Path(model_path).read_bytes())

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = get_transducer().encode(texts)
        round_trips = pc.equal(
            pa.array(get_transducer().decode(ids, offsets), texts.type), texts
        )
        return pa.StructArray.from_arrays(
            [to_list_array(ids, offsets), round_trips], ["token_ids", "round_trips"]
        )

    encoded = map_texts(
        "text", encode, "token_ids array<int>, round_trips boolean", _BATCH_BYTES
    )
    return documents.select("doc_id", encoded.alias("encoded")).selectExpr(
        "doc_id",
        "encoded.token_ids",
        "bigint(size(encoded.token_ids)) AS n_tokens",
        "encoded.round_trips",
    )


def decode_ids(token_ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    BOS and EOS tokens are skipped. Null and unknown ids decode to the model's unknown-token text,
    and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    get_transducer = cache_per_worker(PieceTransducer, Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_slice in batch_slices(lengths, _BATCH_IDS):
                ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                yield pa.array(
                    get_transducer().decode(
                        ids, lengths_to_offsets(lengths[row_slice])
                    ),
                    pa.string(),
                )

    return arrow_udf(decode, "string")(token_ids)
