"""Byte-level BPE with the tiktoken library and a local rank file.

Encoding and decoding run within each partition, without a shuffle. Long texts are first chunked at boundaries that
no match of the split pattern can span, which limits tiktoken's memory use without changing the token ids.
Decoding returns raw bytes, because a token sequence may start or end inside a multi-byte character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from foilwake.llm.batches import to_list_array, map_slices, to_python_strings
from foilwake.llm.documents import text_or_empty

# Pre-tokenization pattern that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 15
MAX_RANK_FILE_BYTES = 64 << 20

_TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
_DECODED_FIELD = StructField("decoded", BinaryType())

# A SPLIT_PATTERN match ends where whitespace begins, and where punctuation follows a letter or digit. The pattern's
# only lookahead follows whitespace, so splitting at these boundaries changes no match on either side.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)


@dataclass(frozen=True)
class ByteBpeTokenizer:
    """A tokenizer backed by a broadcast vocabulary. Special tokens are encoded as ordinary text."""

    rank_file: Broadcast[bytes]
    piece_chars: int = CHUNK_CHARS

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, piece_chars: int = CHUNK_CHARS
    ) -> ByteBpeTokenizer:
        """Read and broadcast a rank file (base64 token and rank per line). It only needs to exist on the driver."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file.")
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()), piece_chars)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids`` in each row. Null and empty texts produce an empty array.

        An existing ``token_ids`` column is overwritten; all other columns pass through.
        """
        return _replace(
            documents,
            "text",
            text_or_empty(),
            [_TOKEN_IDS_FIELD],
            lambda texts: [self._encode_all(texts)],
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into the binary column ``decoded``, overwriting it if it exists.

        The result is null if the array is null or contains a null or an out-of-vocabulary id.
        """
        return _replace(
            encoded_df,
            "decoded",
            col("token_ids"),
            [_DECODED_FIELD],
            lambda ids: [self._decode_all(ids)],
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode`, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = self._encode_all(texts)
            return [ids, self._decode_all(ids)]

        return _replace(
            documents,
            "text",
            text_or_empty(),
            [_TOKEN_IDS_FIELD, _DECODED_FIELD],
            encode_and_decode,
        )

    @cached_property
    def _codec(self) -> _Codec:
        """The codec, built once per task so that idle workers do not keep it in memory."""
        return _Codec(self.rank_file.value)

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        return to_list_array(
            [
                self._codec.encode(text, self.piece_chars)
                for text in to_python_strings(texts)
            ]
        )

    def _decode_all(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [self._codec.decode(ids.values) for ids in id_lists], pa.binary()
        )


def split_at_safe_boundaries(
    text: str, piece_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """Task-local wrapper around the tiktoken encodings for one vocabulary."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = self._encoding_for(SPLIT_PATTERN)

    def encode(self, text: str, piece_chars: int) -> np.ndarray:
        return np.concatenate(
            [
                np.array(self._ids(chunk), np.int32)
                for chunk in split_at_safe_boundaries(text, piece_chars)
            ]
        )

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._encoding.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 8 * CHUNK_CHARS:
            return self._encoding.encode_ordinary(chunk)
        # tiktoken's regex engine overflows on very long runs, so pre-tokenize here and use it only for BPE merges.
        merge_encoding = self._encoding_for(r"(?s).+")
        return [
            token
            for match in regex.finditer(SPLIT_PATTERN, chunk)
            for token in merge_encoding.encode_ordinary(match[0])
        ]

    def _encoding_for(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _replace(
    df: DataFrame,
    drop_col: str,
    source: Column,
    output_fields: list[StructField],
    compute: Callable[[pa.Array], list],
) -> DataFrame:
    """Drop ``drop_col`` and append ``output_fields``, computed from ``source``."""
    output_cols = [field.name for field in output_fields]
    passthrough_cols = df.drop(drop_col, *output_cols).columns
    input_df = df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), source
    )
    # Use temporary aliases, because columns whose names need quoting cannot be passed to Python functions.
    aliases = [f"column_{i}" for i in range(len(passthrough_cols))]
    input_df = input_df.toDF(*aliases, "source")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["source"])],
                names=aliases + output_cols,
            )

    schema = StructType([*input_df.drop("source").schema, *output_fields])
    return map_slices(input_df, "source", process_batches, schema).toDF(
        *passthrough_cols, *output_cols
    )
