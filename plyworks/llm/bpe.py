"""Byte-level BPE encoding and decoding of whole texts, with a given vocabulary."""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plyworks.llm.arrays import Texts, lengths_to_offsets, to_struct_array
from plyworks.llm.frames import iter_chunks, map_texts
from plyworks.llm.pieces import split_texts
from plyworks.llm.transducer import ID_TYPE, StreamDecoder, Transducer

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast to every executor, so its size is capped.
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

# Pieces are deduplicated per chunk before encoding, so large chunks save work.
_CHUNK_BYTES = 1 << 21
_IDS_PER_BATCH = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local `.tiktoken` file, where each line holds a Base64 token and its rank (its id)."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Encoder:
    """Pre-tokenizes texts and runs the transducer once per distinct piece."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._transducer = Transducer(ranks)
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces_per_text = [
            pa.array(pieces, pa.binary())
            for pieces in split_texts(texts, self._pattern)
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        packed = Texts.of_bytes(
            self._transducer.encode(pieces.dictionary).take(pieces.indices)
        )
        ids = packed.units.view(ID_TYPE)
        offsets = (
            packed.offsets[lengths_to_offsets(list(map(len, pieces_per_text)))]
            // ids.itemsize
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _get_cached_encoder(broadcast_value: dict) -> _Encoder:
    """Return the encoder cached in the broadcast value, creating it on first use.

    Workers reuse broadcast values across tasks, so the transducer's computed arcs are reused too.
    """
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = _Encoder(
            broadcast_value["ranks"], broadcast_value["pattern"]
        )
    return broadcast_value["encoder"]


def _decode(decoder: StreamDecoder, sequences: pa.ListArray) -> pa.Array:
    def decode_sequence(ids: pa.Array) -> str:
        batches = (
            ids[start : start + _IDS_PER_BATCH]
            for start in range(0, len(ids), _IDS_PER_BATCH)
        )
        return "".join(map(decoder.feed, batches)) + decoder.finish()

    return pa.array(
        [decode_sequence(sequence.values) for sequence in sequences], pa.string()
    )


class Tokenizer:
    """BPE column functions for one vocabulary. Token ids match tiktoken's for ordinary text.

    Rows are processed independently, so ids, duplicate rows, other columns and empty tables need no
    special handling. Null text is treated as empty and has no tokens. Long texts are not truncated,
    and encoding takes linear time even for a single huge piece. Ties between equal pairs are broken
    by merging the leftmost first.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"The vocabulary is larger than {MAX_VOCABULARY_BYTES} bytes."
            )
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must have no capturing groups.")
        self._shared = spark.sparkContext.broadcast(
            {"ranks": dict(ranks), "pattern": pattern}
        )

    def encode(self, text: Column) -> Column:
        """Encode each text as an array of token ids."""
        broadcast_vocab = self._shared

        def create_kernel():
            return _get_cached_encoder(broadcast_vocab.value).encode

        return map_texts(
            F.coalesce(text, F.lit("")), create_kernel, "array<int>", _CHUNK_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids. Nulls are skipped, invalid UTF-8 becomes U+FFFD, unknown ids raise."""
        broadcast_vocab = self._shared

        @F.arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = StreamDecoder(broadcast_vocab.value["ranks"])
            for sequences in batches:
                for chunk in iter_chunks(
                    sequences, sequences.offsets.to_numpy(), _IDS_PER_BATCH
                ):
                    yield _decode(decoder, chunk)

        return decode_ids(F.coalesce(F.array_compact(ids), F.array()))

    def round_trip(self, text: Column) -> Column:
        """Return a struct of `token_ids` and their `decoded` text, computed in a single UDF."""
        broadcast_vocab = self._shared

        def create_kernel():
            encoder = _get_cached_encoder(broadcast_vocab.value)
            decoder = StreamDecoder(broadcast_vocab.value["ranks"])

            def kernel(texts: pa.Array) -> pa.Array:
                ids = encoder.encode(texts)
                return to_struct_array(token_ids=ids, decoded=_decode(decoder, ids))

            return kernel

        text_col = F.coalesce(text, F.lit(""))
        return map_texts(
            text_col,
            create_kernel,
            "token_ids array<int>, decoded string",
            _CHUNK_BYTES,
        )
