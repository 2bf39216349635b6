import os
import random
import sys
from hashlib import sha256
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings as search_settings, strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_sample_documents
from tests.support import assert_same_rows
from turnout.llm import bpe, byte_pairs, jobs
from turnout.workspace import create_small_dataframe

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_VOCABULARY))

TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "v",
    "S",
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "\x00",
    "1",
    "²",
    "é",
    "!",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "aaa", "<|endoftext|>", "<|", "🙂"])
    | st.text(max_size=3)
).map("".join)


def encode_texts(texts: list[str], match_special: bool = True) -> list[list[int]]:
    encoder = byte_pairs.Encoder(bpe.load_vocabulary(), match_special)
    return encoder.encode(pa.array(texts, pa.binary())).to_pylist()


def reference_token_ids(texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]


@search_settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(texts) == reference_token_ids(texts)


def test_pre_tokenization_matches_reference_across_unicode():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    words, _ = bpe.load_vocabulary().split(pa.array([text], pa.binary()), True)
    expected = [
        text[start:end]
        for _, (start, end) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert words.cast(pa.string()).equals(pa.array(expected))


def test_encodes_very_long_words():
    texts = [
        "a" * 10_001,
        " " * 999 + "x",
        "=" * 4097,
        "".join(random.Random(0).choices("etaoinsh", k=20_000)),
    ]
    texts += [
        "".join(random.Random(0).choices(alphabet, k=200_000))
        for alphabet in (ascii_lowercase, "漢字かなé")
    ]
    assert encode_texts(texts) == reference_token_ids(texts)


def test_encoding_is_correct_after_cache_eviction(monkeypatch, sample_dir):
    monkeypatch.setattr(byte_pairs, "_MEMORY_BYTES", 10_000)
    encoder = byte_pairs.Encoder(bpe.load_vocabulary(), True)
    texts = [text for _, text in load_sample_documents(sample_dir)[:40]]
    assert [
        encoder.encode(pa.array([text], pa.binary()))[0].as_py() for text in texts
    ] == reference_token_ids(texts)


def test_special_token_is_plain_text_when_matching_is_disabled():
    assert encode_texts(["<|endoftext|>"], match_special=False) == [
        sum(reference_token_ids(["<|", "endoftext", "|>"]), [])
    ]


@search_settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(ids):
    decoded = bpe.load_vocabulary().decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


def test_token_digests_match_reference_on_sample_data(spark, sample_dir):
    rows = load_sample_documents(sample_dir)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
            True,
        )
        for (doc_id, text), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
    ]
    assert_same_rows(jobs.token_digests(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark):
    vocabulary = bpe.load_vocabulary()
    tokens_df = bpe.encode(
        documents(spark, EDGE_CASE_ROWS, clashing=True),
        vocabulary,
        keep=["doc_id", "n_tokens", "a.b"],
    )
    assert tokens_df.dtypes[1:] == [
        ("a.b", "string"),
        ("n_tokens", "bigint"),
        ("token_ids", "array<int>"),
    ]
    assert_same_rows(
        bpe.decode(tokens_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    invalid_df = create_small_dataframe(
        spark,
        [(1, None), (2, [None, -1, 64, 2**40])],
        "doc_id long, token_ids array<long>",
    )
    assert_same_rows(bpe.decode(invalid_df, vocabulary), [(1, ""), (2, "a")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="Only byte-level"):
        bpe.load_vocabulary(str(TOKENIZER_DIR / "word_bpe_49k.json"))
