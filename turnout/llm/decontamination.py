"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A *window* is a sequence of consecutive words. A *seed* is the hash of the words that a mask selects from a window,
so substitutions at unselected positions do not change it. Benchmark windows are deduplicated across items.

The corpus is scanned once, regardless of benchmark size. Each task uses a Bloom filter of the benchmark's seeds to
emit only candidate windows. Candidates are joined to the benchmark on seed, then verified word by word.

Items that share a prompt produce many distinct windows with the same seed. Such a *hot* seed is replaced by wider
seeds that skip only the substituted positions. Windows that share a wider seed are equivalent for matching, so only
one representative is indexed.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm import arrays
from turnout.llm.rows import (
    column,
    with_row_id,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
    text_or_empty,
)
from turnout.llm.vectors import as_list_array, as_matrix
from turnout.operators.joins import join_lookup
from turnout.settings import Setting
from turnout.workspace import requires_shuffle

# Maximum size of the broadcast Bloom filter. Below 8 bytes per seed, more false positives reach the join.
PREFILTER_BYTES = Setting("spark.turnout.llm.sieveBytes", 128 * 1024**2)

# A seed shared by more than this many benchmark windows is treated as hot.
HOT_SEED_WINDOWS = Setting("spark.turnout.llm.crowdedWindows", 16)

_PREFILTER_BITS_PER_SEED = 5
_MAX_ID = 2**63 - 1


def _mask_to_positions(mask: str, shift: int = 0) -> list[int]:
    return [shift + pos for pos, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: ``window`` aligned words, of which at most ``substitutions`` differ.

    An item shorter than the window must match over its full length, with the substitution limit scaled
    proportionally and rounded down. A one-word item therefore matches every occurrence of that word, so exclude
    bare answers from the benchmark. To avoid missed overlaps, the masks must leave at least one seed unchanged
    for every combination of substituted positions.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window < 63:
            raise ValueError(
                "The window must be longer than the number of substitutions, and under 63 words."
            )
        self.placements(self.window)

    def allowed(self, width: int) -> int:
        return self.substitutions * width // self.window

    def placements(self, width: int) -> list[tuple[str, int]]:
        """Greedily select (mask, shift) pairs so that any allowed substitutions leave at least one seed unchanged."""
        masks = (
            self.masks
            if width == self.window
            else ["1" * (width // (self.allowed(width) + 1))]
        )
        candidates = [
            (mask, shift) for mask in masks for shift in range(width - len(mask) + 1)
        ]
        uncovered, selected = set(combinations(range(width), self.allowed(width))), []
        while uncovered:
            coverage = {
                pair: set(filter(set(_mask_to_positions(*pair)).isdisjoint, uncovered))
                for pair in candidates
            }
            if not any(coverage.values()):
                raise ValueError(
                    f"No mask survives substitutions at words {min(uncovered)}."
                )
            selected.append(max(candidates, key=lambda pair: len(coverage[pair])))
            uncovered -= coverage[selected[-1]]
        return selected

    def selections(self, width: int) -> dict[int, list[int]]:
        """Map each placement's bitmask to the wider bitmasks that replace it for hot seeds.

        A bitmask has one bit set per selected word, plus a sentinel bit at position ``width``.
        """
        full_mask, bitmasks = 2 ** (width + 1) - 1, {}
        for placement in self.placements(width):
            gaps = [
                1 << pos
                for pos in range(width)
                if pos not in _mask_to_positions(*placement)
            ]
            gap_subsets = (
                subset
                for count in range(self.allowed(width) + 1)
                for subset in combinations(gaps, count)
            )
            bitmasks[full_mask - sum(gaps)] = [
                full_mask - sum(subset) for subset in gap_subsets
            ]
        return bitmasks


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, item_id, first_word and n_words for each maximal span of words that overlaps the benchmark.

    item_id comes from the span's best match, ranked by fewest substitutions, then fewest distinct items containing
    the window, then smallest item_id (nulls last). Words are lowercased sequences of letters and digits, indexed
    from 0. Null and empty texts never match, and null ids are preserved.
    """
    return _find_overlaps(with_row_id(docs, ["doc_id"]), benchmark, config).drop(
        "row_id"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, contaminated, n_overlaps, longest_overlap (in words) and item_id for each row.

    item_id comes from the longest overlap, with ties broken by smallest item_id. Rows are evaluated independently,
    even if they share a doc_id. Null and empty texts are clean, as is every document if the benchmark is empty.
    Long texts are not truncated. Empty input returns no rows, and output columns overwrite ``keep`` columns of
    the same name.
    """
    rows = with_row_id(docs, keep)
    overlap_stats = (
        _find_overlaps(rows, benchmark, config)
        .groupBy("row_id")
        .agg(
            F.count("*").alias("n_overlaps"),
            F.max("n_words").alias("longest_overlap"),
            F.min_by("item_id", F.struct(-F.col("n_words"), "item_id")).alias(
                "item_id"
            ),
        )
    )
    flagged = join_lookup(
        rows.select("row", "row_id"), materialize_to_storage(overlap_stats), ["row_id"]
    )
    counts = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_overlaps", "longest_overlap")
    ]
    return unpack_passthrough_columns(
        flagged.select(
            "row", F.isnotnull("n_overlaps").alias("contaminated"), *counts, "item_id"
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that overlap no benchmark item, preserving all columns."""
    rows = with_row_id(docs, docs.columns)
    return join_lookup(
        rows,
        _find_contaminated_row_ids(rows, benchmark, config),
        ["row_id"],
        "left_anti",
    ).select("row.*")


def deduplicate_preferring_clean(
    docs: DataFrame,
    benchmark: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Deduplicate in favor of clean documents, for use before ``remove_contaminated``.

    ``deduplicate`` must prefer smaller doc_ids. Contaminated documents temporarily get ids above all others, so
    they never retain the only copy of clean text. A contaminated document whose text is modified is dropped
    immediately, because the overlap may no longer be detectable in the remaining text.
    """
    rows = with_row_id(docs, docs.columns)
    meta_col = f"given_{uuid4().hex}"
    num_free_ids = _MAX_ID - max(rows.agg(F.max("doc_id")).first()[0] or 0, 0)
    contaminated_ids = _find_contaminated_row_ids(rows, benchmark, config)
    temp_id = F.lit(_MAX_ID) - F.pmod(F.xxhash64("row_id"), F.lit(max(num_free_ids, 1)))
    flagged = join_lookup(
        rows, contaminated_ids.withColumn("late_id", temp_id), ["row_id"]
    )
    meta = F.struct(
        "row.doc_id",
        "late_id",
        F.when(F.isnotnull("late_id"), F.xxhash64("text")).alias("digest"),
    )
    rekeyed = flagged.select("row.*", meta.alias(meta_col)).withColumn(
        "doc_id", F.coalesce(f"{meta_col}.late_id", "doc_id")
    )
    deduplicated = deduplicate(
        materialize_to_storage(rekeyed) if requires_shuffle(rekeyed) else rekeyed
    )
    deduplicated = deduplicated.filter(
        f"{meta_col}.digest IS NULL OR {meta_col}.digest = xxhash64(text)"
    )
    return deduplicated.withColumn("doc_id", F.col(f"{meta_col}.doc_id")).select(
        *map(column, docs.columns)
    )


def _find_contaminated_row_ids(
    rows: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    return materialize_to_storage(
        _find_overlaps(rows, benchmark, config).select("row_id").distinct()
    )


def _find_overlaps(
    rows: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    spark = rows.sparkSession
    windows = _build_benchmark_windows(benchmark, config)
    width_counts = dict(windows.groupBy(F.size("words")).count().collect())
    selections = {
        width: config.selections(width) for width in {config.window, *width_counts}
    }
    narrow_seeds = F.inline(
        _compute_seeds(
            "size(words)", {width: list(masks) for width, masks in selections.items()}
        )
    )
    wide_seeds = _compute_seeds(
        "selection",
        {mask: wider for masks in selections.values() for mask, wider in masks.items()},
    )
    seed_counts = (
        windows.select(narrow_seeds).groupBy("seed").agg(F.count("*").alias("crowd"))
    )
    hot_seeds = materialize_to_storage(
        seed_counts.filter(F.col("crowd") > HOT_SEED_WINDOWS.value(spark))
    )

    def explode_seeds(df: DataFrame) -> DataFrame:
        seeds = F.when(F.isnull("crowd"), F.array("seed")).otherwise(wide_seeds["seed"])
        return join_lookup(
            df.select("*", narrow_seeds), hot_seeds, ["seed"]
        ).withColumn("seed", F.explode(seeds))

    rank_key = F.struct(
        "items",
        F.isnull("item_id").alias("unnamed"),
        "item_id",
        F.col("words").alias("theirs"),
    )
    seed_groups = explode_seeds(windows).groupBy(
        "seed", F.when(F.isnull("crowd"), F.col("words"))
    )
    seed_index = materialize_to_storage(
        seed_groups.agg(F.min(rank_key).alias("best")).select("seed", "best.*")
    )

    candidates = _find_candidate_windows(rows, _Sieve.of(windows, width_counts, config))
    num_mismatches = F.expr(
        "size(filter(words, (word, place) -> word != get(theirs, place)))"
    )
    matches = (
        join_lookup(explode_seeds(candidates), seed_index, ["seed"], "inner")
        .withColumns(
            {"faults": num_mismatches, "end": F.col("start") + F.size("words")}
        )
        .filter(f"faults <= {config.substitutions} * size(words) div {config.window}")
        .groupBy("row_id", "doc_id", "start")
        .agg(
            F.max("end").alias("end"),
            F.min(F.struct("faults", "items", "unnamed", "item_id")).alias("best"),
        )
    )
    return _runs(matches)


def _runs(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matching windows into spans."""
    window_spec = "PARTITION BY row_id ORDER BY start"
    agg_exprs = [
        "min(best).item_id AS item_id",
        "min(start) AS first_word",
        "max(end) - min(start) AS n_words",
    ]
    return (
        matches.selectExpr(
            "*",
            f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach",
        )
        .selectExpr("*", f"count_if(start > reach) OVER ({window_spec}) AS run")
        .groupBy("row_id", "doc_id", "run")
        .agg(*map(F.expr, agg_exprs))
        .drop("run")
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct window's word hashes, distinct item count and smallest item_id."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, offsets = _hash_words(batch["text"])
            widths = np.minimum(np.diff(offsets), config.window)
            item_idx, starts = arrays.expand_counts(
                np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
            )
            window_idx, pos = arrays.expand_counts(widths[item_idx])
            window_words = arrays.list_array(
                words[(offsets[item_idx] + starts)[window_idx] + pos],
                arrays.lengths_to_offsets(widths[item_idx]),
            )
            yield batch.drop_columns("text").take(item_idx).append_column(
                "words", window_words
            )

    items = benchmark.groupBy(_valid_text()).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    windows = items.withColumn("item", F.xxhash64("text")).mapInArrow(
        extract_windows, "item_id long, item long, words array<long>"
    )
    agg_exprs = F.count_distinct("item").alias("items"), F.min("item_id").alias(
        "item_id"
    )
    return materialize_to_storage(windows.groupBy("words").agg(*agg_exprs))


def _find_candidate_windows(rows: DataFrame, bloom_filter: "_Sieve") -> DataFrame:
    """Return the row_id, doc_id, start and word hashes of each window with a seed that passes the Bloom filter."""
    broadcast_bits = rows.sparkSession.sparkContext.broadcast(bloom_filter.bits)
    placements = bloom_filter.placements

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, offsets = _hash_words(batch["text"])
            for width, starts in _Sieve(broadcast_bits.value, placements).window_starts(
                words
            ):
                doc_idx = np.searchsorted(offsets, starts, side="right") - 1
                in_bounds = starts + width <= offsets[doc_idx + 1]
                doc_idx, starts = doc_idx[in_bounds], starts[in_bounds]
                window_cols = {
                    "start": starts - offsets[doc_idx],
                    "words": as_list_array(words[starts[:, None] + np.arange(width)]),
                }
                yield pa.record_batch(
                    {name: batch[name].take(doc_idx) for name in ("row_id", "doc_id")}
                    | window_cols
                )

    texts = repartition_small_input(rows.select("row_id", "doc_id", _valid_text()))
    try:
        return materialize_to_storage(
            texts.mapInArrow(
                scan, "row_id long, doc_id long, start long, words array<long>"
            )
        )
    finally:
        broadcast_bits.destroy()


def _compute_seeds(key_expr: str, bitmasks_by_key: dict[int, list[int]]) -> Column:
    """Hash the ``words`` column into an array of (selection, seed) structs, one per bitmask for the row's key."""
    literals_by_key = {
        key: ", ".join(f"{mask}L" for mask in masks)
        for key, masks in bitmasks_by_key.items()
    }
    cases = " ".join(
        f"WHEN {key} THEN array({literals})"
        for key, literals in literals_by_key.items()
    )
    seed = (
        "xxhash64(chosen, filter(words, (word, place) -> bit_get(chosen, place) = 1))"
    )
    return F.expr(
        f"transform(CASE {key_expr} {cases} END, chosen -> named_struct('selection', chosen, 'seed', {seed}))"
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, byte_offsets = arrays.flatten_bytes(normalized)
    delimiters = bytes(
        set(range(128)) - set((string.ascii_letters + string.digits).encode())
    )
    cleaned = np.frombuffer(
        data.tobytes().translate(bytes.maketrans(delimiters, b" " * len(delimiters))),
        np.uint8,
    )
    vocabulary, word_ids, word_offsets = arrays.split_words(
        arrays.binary_array(cleaned, byte_offsets)
    )
    return (
        arrays.hash_texts(vocabulary.to_numpy(zero_copy_only=False)).view(np.int64)[
            word_ids
        ],
        word_offsets,
    )


@dataclass(frozen=True)
class _Sieve:
    """A blocked Bloom filter that stores each seed in one 64-bit block. ``placements`` is keyed by window width."""

    bits: np.ndarray
    placements: dict[int, list[tuple[str, int]]]

    @classmethod
    def of(
        cls, windows: DataFrame, width_counts: dict[int, int], config: MatchConfig
    ) -> "_Sieve":
        """Build the Bloom filter from ``windows``, given the number of windows of each width."""
        target_blocks = max(2 * len(config.masks) * sum(width_counts.values()), 2**18)
        num_blocks = 2 ** max(
            min(
                target_blocks, PREFILTER_BYTES.value(windows.sparkSession) // 8
            ).bit_length()
            - 1,
            1,
        )
        placements = {width: config.placements(width) for width in width_counts}

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = as_matrix(batch["words"], config.window)
                widths = batch["words"].value_lengths().to_numpy()
                for width, shifted_masks in placements.items():
                    for mask, shift in shifted_masks:
                        seeds = cls._seeds(words[widths == width].ravel(), mask)[
                            shift :: config.window
                        ]
                        yield pa.record_batch(
                            {
                                "place": cls._places(seeds, num_blocks),
                                "bits": cls._pattern(seeds),
                            }
                        )

        merged = (
            windows.mapInArrow(set_bits, "place long, bits long")
            .groupBy("place")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        bits = np.zeros(num_blocks, np.int64)
        bits[merged[0].to_numpy()] = merged[1].to_numpy()
        return cls(bits, placements)

    def window_starts(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the start positions of the windows that have a seed passing the filter."""
        hits_by_mask = {}
        for mask in {
            mask
            for shifted_masks in self.placements.values()
            for mask, _ in shifted_masks
        }:
            seeds = self._seeds(words, mask)
            blocks = self.bits[self._places(seeds, len(self.bits))]
            nonzero_idx = np.flatnonzero(blocks)
            hits_by_mask[mask] = nonzero_idx[
                self._pattern(seeds[nonzero_idx]) & ~blocks[nonzero_idx] == 0
            ]
        for width, shifted_masks in self.placements.items():
            starts = np.unique(
                np.concatenate(
                    [hits_by_mask[mask] - shift for mask, shift in shifted_masks]
                )
            )
            yield width, starts[starts >= 0]

    @staticmethod
    def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
        """Hash the words selected by ``mask`` at every start position."""
        seeds = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
        for pos in _mask_to_positions(mask):
            seeds += words.view(np.uint64)[pos : pos + len(seeds)]
            seeds *= arrays.GOLDEN_GAMMA
        return seeds

    @staticmethod
    def _places(seeds: np.ndarray, num_blocks: int) -> np.ndarray:
        return (seeds >> 65 - num_blocks.bit_length()).view(np.int64)

    @staticmethod
    def _pattern(seeds: np.ndarray) -> np.ndarray:
        bits = [
            np.uint64(1) << (seeds >> 6 * probe & 63)
            for probe in range(_PREFILTER_BITS_PER_SEED)
        ]
        return np.bitwise_or.reduce(bits).view(np.int64)
