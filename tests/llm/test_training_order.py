import os
import zlib
from hashlib import blake2b
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
)
from turnout.llm import bpe
from turnout.llm.training_order import (
    FeistelPermutation,
    open_training_order,
    read_sequences,
    write_training_order,
)

END = 50256


def tokenize_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, END]
        for encoding in tokenizer.encode_batch([text or "" for text in texts])
    ]


def written(docs, path: Path, key: str = "key", **options) -> tuple[list, dict]:
    index_df = write_training_order(
        docs, str(path), bpe.load_vocabulary(), key, 128, 50, **options
    )
    return index_df.orderBy("slot").collect(), open_training_order(
        docs.sparkSession, str(path)
    )


def build_token_stream(index: list, layout: dict) -> list[int]:
    sequences = sorted(
        (row.sequence, ids[: row.n_tokens].tolist())
        for row, ids in zip(index, read_sequences(layout))
    )
    return [token for _, ids in sequences for token in ids]


def reference_feistel_slot(sequence_id: int, size: int, key: str) -> int:
    """Apply eight Feistel rounds using the SplitMix64 finalizer, cycle-walking until the result is in range."""
    half_domain = 4
    digest = blake2b(key.encode()).digest()
    while half_domain * half_domain < size:
        half_domain *= 2
    left, right = divmod(sequence_id, half_domain)
    for start in range(0, 64, 8):
        value = right ^ int.from_bytes(digest[start : start + 8], "little")
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        left, right = right, left ^ (value ^ value >> 31) % half_domain
    result = right * half_domain + left
    return result if result < size else reference_feistel_slot(result, size, key)


def test_sequence_order_matches_feistel_permutation_for_each_key(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(30)]
    tokens = sum(tokenize_texts([text for _, text in rows]), [])
    orders = []
    sequences = [
        (tokens[start : start + 128] + [END] * 128)[:128]
        for start in range(0, len(tokens), 128)
    ]
    for key in ("epoch-0", "epoch-1"):
        index, layout = written(documents(spark, rows), tmp_path / key, key)
        orders.append(
            sorted(
                range(len(sequences)),
                key=lambda sequence_id: reference_feistel_slot(
                    sequence_id, len(sequences), key
                ),
            )
        )
        assert [row.sequence for row in index] == orders[-1] != sorted(orders[-1])
        assert [ids.tolist() for ids in read_sequences(layout)] == [
            sequences[sequence_id] for sequence_id in orders[-1]
        ]
    assert orders[0] != orders[1]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    sequence_ids = np.arange(size)
    slots = permutation.apply(sequence_ids)
    assert np.array_equal(np.sort(slots), sequence_ids) and np.array_equal(
        permutation.invert(slots), sequence_ids
    )


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    sequence_ids = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).apply(sequence_ids) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([sequence_ids, slots_a, slots_b, np.roll(slots_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )


def test_shards_contain_all_tokens_and_reads_resume_at_any_slot(
    spark, sample_dir, tmp_path
):
    rows = sorted(load_sample_documents(sample_dir))[:120]
    index, layout = written(documents(spark, rows[::-1]), tmp_path)
    assert [row.slot for row in index] == list(range(layout["sequences"]))
    assert build_token_stream(index, layout) == sum(
        tokenize_texts([text for _, text in rows]), []
    )
    for row in index[::37] + index[-1:]:
        stored_bytes = Path(
            layout["folder"].removeprefix("file:"), row.file
        ).read_bytes()[row.byte_offset :][:256]
        assert (
            zlib.crc32(stored_bytes) == row.crc32
            and next(read_sequences(layout, row.slot)).tobytes() == stored_bytes
        )
    assert len(list(read_sequences(layout, 75))) == len(index) - 75


def test_edge_case_output_is_independent_of_partitioning(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (20, "a <|endoftext|> b")]
    index, layout = written(documents(spark, rows, clashing=True), tmp_path / "one")
    repartitioned_index, _ = written(
        documents(spark, rows[::-1]).repartition(3), tmp_path / "two", waves=1
    )
    assert index == repartitioned_index
    stream = np.array(build_token_stream(index, layout))
    doc_tokens = [
        ids.tolist() for ids in np.split(stream, np.flatnonzero(stream == END)[:-1] + 1)
    ]
    assert sorted(doc_tokens) == sorted(tokenize_texts([text for _, text in rows]))
