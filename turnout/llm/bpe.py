"""Byte-level BPE encoding and decoding of documents. Neither requires a shuffle."""

import os
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.llm import arrays
from turnout.llm.byte_pairs import Encoder, Vocabulary
from turnout.llm.rows import (
    pack_passthrough_columns,
    compute_text_metrics,
    repartition_small_input,
    unpack_passthrough_columns,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_DECODE_BATCH_SIZE = 1_000_000


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, or the default vocabulary from TOKENIZER_DIR.

    The vocabulary is serialised with the task closure, so executors do not need a copy of the file.
    """
    return Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_text(
            "utf-8"
        )
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    match_special: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, n_tokens and token_ids for each row, matching the ``tokenizers`` library.

    Special token strings map to their ids unless ``match_special`` is False. ``verify`` runs a round-trip
    check, which adds ids_sha256 (over little-endian 32-bit ids), decoded_sha256 and round_trips.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. No tokens are added, and there is no
    truncation or padding. Rows are encoded independently, so document ids may be null or duplicated. Empty input
    returns no rows, and output columns overwrite ``keep`` columns of the same name.
    """
    encoder = Encoder(vocabulary, match_special)

    def encode_batch(texts: pa.Array) -> dict:
        token_ids = encoder.encode(texts)
        columns = {
            "n_tokens": token_ids.value_lengths().cast("int64"),
            "token_ids": token_ids,
        }
        if verify:
            decoded = vocabulary.decode(token_ids).view(pa.binary())
            columns["ids_sha256"] = _sha256_digests(
                token_ids.values.to_numpy().astype("<u4"), token_ids.offsets.to_numpy()
            )
            columns["decoded_sha256"] = _sha256_digests(*arrays.flatten_bytes(decoded))
            columns["round_trips"] = pc.equal(decoded, texts)
        return columns

    verify_fields = (
        ", ids_sha256 string, decoded_sha256 string, round_trips boolean"
        if verify
        else ""
    )
    input_df = repartition_small_input(
        docs_df.select(
            pack_passthrough_columns(keep), F.make_valid_utf8("text").alias("text")
        )
    )
    return unpack_passthrough_columns(
        compute_text_metrics(
            input_df,
            encode_batch,
            f"n_tokens long, token_ids array<int>{verify_fields}",
        )
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the text decoded from ``token_ids`` for each row, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and incomplete characters become U+FFFD.
    Long arrays are not truncated, and duplicate rows are decoded independently. Empty input returns no rows, and
    ``text`` overwrites a ``keep`` column of the same name.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slice_by_weight(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                _DECODE_BATCH_SIZE,
            ):
                yield pa.record_batch(
                    {
                        "row": batch["row"][rows],
                        "text": vocabulary.decode(batch["token_ids"][rows]),
                    }
                )

    input_df = encoded_df.select(
        pack_passthrough_columns(keep),
        F.col("token_ids").try_cast("array<int>").alias("token_ids"),
    )
    return unpack_passthrough_columns(
        input_df.mapInArrow(
            decode_batches, StructType([input_df.schema["row"]]).add("text", "string")
        )
    )


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets.tolist())
        ],
        pa.string(),
    )
