"""Vectorised byte-level BPE over a batch of texts, with the symbols of all words stored in one flat array."""

import json
import re
import sys
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.functions.text import WHITE_SPACE
from turnout.llm import arrays

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that the pre-tokenizer matches after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_NO_MERGE = np.iinfo(np.int32).max

# Size limit, in bytes, for the words in each task's encoding cache.
_MEMORY_BYTES = 8 * 1024**2


class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules, loaded from the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self.special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*vocab.values(), *self.special.values()]) + 1

        regular_tokens = (
            token for token in vocab if token.encode() not in self.special
        )
        id_to_bytes = {
            vocab[token]: bytes(alphabet[char] for char in token)
            for token in regular_tokens
        }
        id_to_bytes |= {token_id: token for token, token_id in self.special.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        # Append a sentinel larger than any real key so that searchsorted always returns a valid index.
        keys = np.array(
            [
                *(vocab[left] * self.size + vocab[right] for left, right in merges),
                self.size**2,
            ]
        )
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]
        self._classes = _character_classes()
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[
            *zip(*{pair for token in id_to_bytes.values() for pair in pairwise(token)})
        ] = True

    def split(
        self, texts: pa.Array, match_special: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts and return the words and per-text offsets. Merges never cross word boundaries."""
        data, offsets = arrays.flatten_bytes(texts)
        special_spans = []
        if match_special and self.special:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            )
            special_spans = [
                m.span()
                for bounds in pairwise(offsets.tolist())
                for m in pattern.finditer(data, *bounds)
            ]
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
        is_word_start = self._word_starts(data, is_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        starts = np.flatnonzero(is_word_start[: len(data) + 1])
        return arrays.binary_array(data, starts), np.searchsorted(starts, offsets)

    def merge(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Each iteration merges the lowest-ranked pairs in every unfinished word.

        Words are first split between bytes that are never adjacent in any token, which keeps long words cheap.
        """
        data, offsets = arrays.flatten_bytes(words)
        symbols = self._byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        is_last = ~self._may_join[data, np.roll(data, -1)]
        is_last[offsets[1:] - 1] = True
        lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        output_ids = np.full(len(data), -1, np.int32)
        ranks = np.where(is_last, _NO_MERGE, self._rank(symbols, np.roll(symbols, -1)))
        while len(lengths):
            starts = arrays.lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            repeated_min_ranks = np.repeat(min_ranks, lengths)
            drop_mask = repeated_min_ranks == _NO_MERGE
            output_ids[positions[drop_mask]] = symbols[drop_mask]

            # For overlapping occurrences of a pair, as in "aaa", merge every other one starting from the left.
            left = np.flatnonzero((ranks == repeated_min_ranks) & ~drop_mask)
            run_start = np.maximum.accumulate(
                np.where(arrays.changes(left - np.arange(len(left))), left, 0)
            )
            left = left[(left - run_start) & 1 == 0]
            symbols[left] = self._merged_ids[ranks[left]]
            word_indices = np.searchsorted(starts, left, side="right") - 1
            lengths = (lengths - np.bincount(word_indices, minlength=len(lengths)))[
                min_ranks != _NO_MERGE
            ]

            drop_mask[left + 1], ranks[left] = True, -1
            active_indices = np.flatnonzero(~drop_mask)
            symbols = symbols[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        token_positions = np.flatnonzero(output_ids >= 0)
        return arrays.list_array(
            output_ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping unknown and null ids and replacing invalid UTF-8 with U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        data, offsets = arrays.flatten_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > self.size), self.size, ids)
            )
        )
        texts = arrays.binary_array(
            data,
            offsets[
                arrays.lengths_to_offsets(
                    token_ids.value_lengths().fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE
        )

    def _word_starts(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Mark where the standard byte-level pre-tokenizer regex starts a match, never crossing ``is_boundary``.

        A word is a run of one character class. The last whitespace character before a word is split from its run
        and becomes the word's prefix if it is an ASCII space. An apostrophe at the start of a word is grouped
        with the contraction suffix that follows it.
        """
        data = np.pad(data, (0, 3))
        classes = self._classes.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._classes[codepoints],
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        is_word_start = arrays.changes(classes) | is_boundary

        is_space = classes == _SPACE
        precedes_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
        is_ascii_space = data[:-1] == ord(" ")
        is_word_start[1:] &= ~(precedes_word & is_ascii_space)
        is_word_start[:-1] |= precedes_word & is_ascii_space
        other_space_indices = np.flatnonzero(precedes_word & ~is_ascii_space)
        for _ in range(2):
            other_space_indices -= data[other_space_indices] & 0xC0 == 0x80
        is_word_start[other_space_indices] = True

        apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == byte) & ~is_boundary[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start


class Encoder:
    """A BPE encoder that caches encoded words across batches and runs merges only on cache misses."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool):
        self._vocabulary = vocabulary
        self._match_special = match_special
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text. The input must be valid UTF-8."""
        words, offsets = self._vocabulary.split(texts, self._match_special)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._vocabulary.merge(self._words[n_cached:])]
        )
        ids_per_word = self._ids.take(dict_encoded.indices[n_cached:])
        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        return arrays.list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )

    def _forget(self) -> None:
        special_tokens = self._vocabulary.special if self._match_special else {}
        self._words = pa.array(list(special_tokens), pa.binary())
        self._ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )


def _byte_alphabet() -> dict[str, int]:
    """Map alphabet characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    fallback = count(0x100)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(fallback)
        ): byte
        for byte in range(256)
    }


def _character_classes() -> np.ndarray:
    characters = pa.array(
        [
            "?" if 0xD800 <= code < 0xE000 else chr(code)
            for code in range(sys.maxunicode + 1)
        ]
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = _LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = _NUMBER
    classes[list(map(ord, WHITE_SPACE))] = _SPACE
    return classes


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split, no normalizer and no word markers is supported."
        )
