"""An n-gram language model trained on a full corpus and stored in a log-frequency Bloom filter.

Tokens are words with A-Z lower-cased, followed by one end token, which also serves as the first word's context.
Smoothing is interpolated absolute discounting, with a discount of one:

    P(w | h) = (max(c(hw) - 1, 0) + types(h) * P(w | shorter h)) / (kept(h) + types(h))

``types`` is the number of distinct tokens that follow a context, and ``kept`` is the sum of their discounted counts.
A singleton n-gram is discounted to zero, so it contributes to ``types`` but needs no filter entry of its own.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from turnout.llm import arrays, bloom
from turnout.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    KeyFunction,
    assign_buckets,
    concat_records,
    rebatch_records,
)
from turnout.llm.rows import (
    pack_passthrough_columns,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
    text_or_empty,
)
from turnout.operators.joins import join_lookup
from turnout.settings import Setting
from turnout.sinks.editions import Output
from turnout.sources.tables import InputError

# Maximum filter size to broadcast. Above this, lookup keys are shuffled to the filter's shards instead.
# Every Python worker holds a copy, so the default suits executors with at least 1.5 GB per core.
FILTER_BROADCAST_BYTES = Setting(
    "spark.turnout.llm.filterBroadcastBytes", 192 * 1024**2
)

# Maximum number of frequent words to broadcast. Counts for the remaining words are looked up with a join.
COMMON_WORDS = Setting("spark.turnout.llm.commonWords", 400_000)
_COMMON_WORD_BYTES = 40

# Training tokens per filter shard, chosen so that a shard can always be built in a single task.
_SHARD_TOKENS = 500_000
_MIN_SHARDS = 32
_AGGREGATION_BATCH_SIZE = 700_000

# A corpus's lookup keys are larger than its text, so they are sent to the shards in this many sequential shuffles.
_WAVES = 3

_NGRAM_DTYPE = np.dtype([("context", "<u8"), ("word", "<u4"), ("count", "<i8")])
_ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<i8"), ("discounted", "<i8"), ("kept", "<i8")]
)

_METRICS_SCHEMA = (
    "n_tokens long, n_known long, base_score double, rare_words array<binary>"
)

# Maps each key to the quantization levels of its discounted count, ``kept`` and ``types``.
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: exact counts in ``words`` (the end token is the empty word) and filter cells in ``shards``."""

    order: int
    tokens: int
    distinct_words: int
    words: DataFrame
    shards: DataFrame

    @property
    def smoothed_tokens(self) -> float:
        """The total token count with add-0.5 smoothing over the vocabulary and the unknown word."""
        return self.tokens + 0.5 * (self.distinct_words + 1)


def train(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model on all n-grams in ``docs``. Null text is treated as empty, and rows are not deduplicated."""
    spark = docs.sparkSession
    texts_df = repartition_small_input(
        docs.select(text_or_empty().cast("binary").alias("text"))
    )
    batch_counts_df = texts_df.mapInArrow(_count_words, "word binary, count long")
    words_df = materialize_to_storage(
        batch_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = words_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    ngram_exchange = Exchange(
        spark, _NGRAM_DTYPE, _ngram_keys, _shard_count(num_tokens)
    )
    entry_exchange = Exchange(
        spark, _ENTRY_DTYPE, _entry_keys, _shard_count(num_tokens)
    )

    def build_word_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_counts = (
            (batch["key"].to_numpy().view(np.uint64), batch["count"].to_numpy())
            for batch in batches
        )
        parts = (
            _build_records(_ENTRY_DTYPE, key=keys, count=counts, discounted=counts)
            for keys, counts in key_counts
        )
        return map(
            entry_exchange.pack, rebatch_records(parts, _AGGREGATION_BATCH_SIZE // 4)
        )

    def build_ngram_entries(
        _shard: int, parts: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        ngrams = _aggregate_bucket(parts, _ngram_keys)
        ngrams = ngrams.compress(ngrams["count"] > 1)
        ngram_entries = _build_records(
            _ENTRY_DTYPE,
            key=_ngram_keys(ngrams),
            count=ngrams["count"],
            discounted=ngrams["count"] - 1,
        )
        context_entries = _sum_by_key(
            _build_records(
                _ENTRY_DTYPE, key=ngrams["context"], kept=ngrams["count"] - 1
            ),
            _entry_keys,
        )
        yield entry_exchange.pack(concat_records([ngram_entries, context_entries]))

    block_dfs = [
        words_df.select(F.xxhash64("word").alias("key"), "count").mapInArrow(
            build_word_entries, BLOCK_SCHEMA
        )
    ]
    for size in range(2, order + 1):
        counts_df = texts_df.mapInArrow(
            partial(_count_ngrams, size, ngram_exchange), BLOCK_SCHEMA
        )
        block_dfs.append(
            materialize_to_storage(
                ngram_exchange.reduce(counts_df, build_ngram_entries, BLOCK_SCHEMA)
            )
        )
    shards_df = entry_exchange.reduce(
        reduce(DataFrame.union, block_dfs),
        _build_shard,
        "shard long, size long, cells binary",
    )
    return LanguageModel(
        order, num_tokens, vocab_size, words_df, materialize_to_storage(shards_df)
    )


def publish_model(model: LanguageModel, path: str) -> None:
    """Save a model for use by later applications, publishing its word counts and filter atomically."""
    output = Output(model.words.sparkSession, path)
    part = output.new_part()
    model.words.write.parquet(f"{output.path_of(part)}/words")
    model.shards.write.parquet(f"{output.path_of(part)}/shards")
    output.publish(
        [part],
        {
            "order": model.order,
            "tokens": model.tokens,
            "distinct_words": model.distinct_words,
        },
    )


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the latest model published at ``path``. Raises ``InputError`` if there is none."""
    output = Output(spark, path)
    if "distinct_words" not in output.facts:
        raise InputError(f"No language model has been published at {path}.")
    tables = {
        name: spark.read.parquet(f"{output.paths()[0]}/{name}")
        for name in ("words", "shards")
    }
    return LanguageModel(**output.facts, **tables)


def score(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each input row, returning the ``keep`` columns plus n_tokens, n_known, base_score and score.

    score is the model's log10 probability of the full text. base_score is a baseline log10 probability from an exact
    unigram model with add-0.5 smoothing. n_known is the number of tokens that were seen in training.

    Null or empty text is scored as a single end token. A model trained on an empty corpus scores every text as 0.
    Each text is scored in full and independently, so ids may be null or duplicated. Empty input returns no rows.
    An output column overwrites a passthrough column with the same name.
    """
    spark = docs.sparkSession
    order = model.order
    smoothed_tokens = model.smoothed_tokens
    input_df = repartition_small_input(
        docs.select(
            pack_passthrough_columns(keep), text_or_empty().cast("binary").alias("text")
        )
    )
    metrics_schema = StructType(
        [input_df.schema["row"], *StructType.fromDDL(_METRICS_SCHEMA)]
    )
    common_words_bc = spark.sparkContext.broadcast(_collect_common_words(model.words))

    def iter_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        return (
            _compute_metrics(batch, common_words_bc.value, smoothed_tokens)
            for batch in arrays.split_batches(batches)
        )

    if 8 * (
        model.shards.agg(F.sum("size")).first()[0] or 0
    ) <= FILTER_BROADCAST_BYTES.value(spark):
        filter_bc = spark.sparkContext.broadcast(
            _collect_filter(model.shards, _shard_count(model.tokens))
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, hashes in iter_metrics(batches):
                yield _with_score(
                    batch,
                    hashes,
                    partial(_lookup_levels, *filter_bc.value),
                    order,
                    smoothed_tokens,
                )

        scored_df = input_df.mapInArrow(
            score_partition, StructType([*metrics_schema]).add("score", "double")
        )
    else:
        scored_df = _score_by_shuffle(input_df, iter_metrics, metrics_schema, model)

    # Rare words were treated as unknown above. Correct n_known and base_score for those seen in training.
    scored_df = materialize_to_storage(
        scored_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    known_words_df = join_lookup(
        scored_df.select("row_id", F.explode("rare_words").alias("word")),
        model.words,
        ["word"],
        "inner",
    )
    corrections_df = known_words_df.groupBy("row_id").agg(
        F.count("*").alias("seen"), F.sum(F.log10(2 * F.col("count") + 1)).alias("gain")
    )
    corrected_exprs = [
        "n_known + coalesce(seen, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
    ]
    return unpack_passthrough_columns(
        scored_df.join(corrections_df, "row_id", "left").selectExpr(
            "row", "n_tokens", *corrected_exprs, "score"
        )
    )


def _shard_count(num_tokens: int) -> int:
    return max(_MIN_SHARDS, num_tokens // _SHARD_TOKENS)


def _collect_common_words(words_df: DataFrame) -> pa.Table:
    """Collect up to ``COMMON_WORDS`` short words whose counts meet a power-of-two threshold, sorted by hash."""
    bit_length = F.length(F.bin("count"))
    remaining = COMMON_WORDS.value(words_df.sparkSession)
    min_bits = 64
    for bits, count in sorted(
        words_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        remaining -= count
        min_bits = bits if remaining >= 0 else min_bits
    is_common = (bit_length >= min_bits) & (
        F.octet_length("word") <= _COMMON_WORD_BYTES
    )
    return (
        words_df.filter(is_common)
        .withColumn("hash", F.xxhash64("word"))
        .toArrow()
        .sort_by("hash")
        .combine_chunks()
    )


def _collect_filter(
    shards_df: DataFrame, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the full filter as cells and shard bounds. An empty shard gets the minimum number of cells, all zero."""
    sizes = np.full(num_shards, bloom.BLOCK_CELLS)
    for shard, size in shards_df.select("shard", "size").collect():
        sizes[shard] = size
    bounds = arrays.lengths_to_offsets(sizes)
    cells = np.zeros(bounds[-1], np.uint64)
    for shard, cell_bytes in shards_df.select("shard", "cells").toLocalIterator():
        cells[bounds[shard] : bounds[shard + 1]] = np.frombuffer(cell_bytes, np.uint64)
    return cells, bounds


def _score_by_shuffle(
    input_df: DataFrame,
    iter_metrics: Callable,
    metrics_schema: StructType,
    model: LanguageModel,
) -> DataFrame:
    """Score without broadcasting the filter, by shuffling each batch's keys to the shards to look up their levels.

    A batch can recompute its keys in the same order, so the responses do not need to include them.
    """
    order = model.order
    smoothed_tokens = model.smoothed_tokens
    num_shards = _shard_count(model.tokens)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes in iter_metrics(batches):
            docs = arrays.list_array(batch.to_struct_array(), np.array([0, len(batch)]))
            word_hashes, token_ids = arrays.dictionary_encode(hashes)
            columns = {
                "lengths": batch["n_tokens"].to_numpy(),
                "words": word_hashes,
                "tokens": token_ids.astype(np.int32),
            }
            yield pa.record_batch(
                {"docs": docs}
                | {name: [values.tobytes()] for name, values in columns.items()}
            )

    def unpack_batch(
        packed: pa.RecordBatch | pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a batch's token hashes, its distinct keys sorted by shard, and each key's shard."""
        dtypes = {"lengths": np.int64, "words": np.uint64, "tokens": np.int32}
        lengths, word_hashes, token_ids = (
            np.frombuffer(packed[name][0].as_py(), dtype)
            for name, dtype in dtypes.items()
        )
        hashes = word_hashes.take(token_ids)
        keys = np.sort(
            np.concatenate([keys for keys, _ in _iter_ngrams(hashes, lengths, order)])
        )
        keys = keys[arrays.changes(keys)]
        shard_ids = assign_buckets(keys, num_shards)
        sort_indices = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        return hashes, keys.take(sort_indices), shard_ids.take(sort_indices)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            _, keys, shard_ids = unpack_batch(packed)
            starts = np.flatnonzero(arrays.changes(shard_ids))
            keys_by_shard = arrays.binary_array(
                keys.view(np.uint8), 8 * np.append(starts, len(keys))
            )
            batch_ids = np.full(len(starts), packed["batch"][0].as_py())
            yield pa.record_batch(
                {"batch": batch_ids, "shard": shard_ids[starts], "keys": keys_by_shard}
            )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        cells = np.frombuffer(
            shard["cells"][0].as_py() if len(shard) else bytes(8 * bloom.BLOCK_CELLS),
            np.uint64,
        )
        keys, offsets = arrays.flatten_bytes(requests["keys"].combine_chunks())
        levels = _lookup_levels(cells, np.array([0, len(cells)]), keys.view(np.uint64))
        levels_by_batch = arrays.binary_array(levels.ravel(), offsets // 8 * 3)
        return requests.select(["batch", "shard"]).append_column(
            "levels", levels_by_batch
        )

    def score_batch(packed: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, keys, _ = unpack_batch(packed)
        levels = np.frombuffer(
            b"".join(responses.sort_by("shard")["levels"].to_pylist()), np.uint8
        ).reshape(-1, 3)
        hit_indices = np.flatnonzero(levels[:, 0])
        keys, levels = pa.array(keys.take(hit_indices)), np.vstack(
            [levels[hit_indices], np.zeros(3, np.uint8)]
        )

        def lookup(lookup_keys: np.ndarray) -> np.ndarray:
            return levels.take(
                pc.index_in(lookup_keys, keys).fill_null(len(keys)).to_numpy(), axis=0
            )

        batch = pa.RecordBatch.from_struct_array(
            packed["docs"].combine_chunks().flatten()
        )
        return pa.table(_with_score(batch, hashes, lookup, order, smoothed_tokens))

    def run_lookup_wave(wave: int) -> DataFrame:
        wave_df = batches_df.filter(f"pmod(hash(batch), {_WAVES}) = {wave}").drop(
            "docs"
        )
        requests_df = wave_df.mapInArrow(
            build_requests, "batch long, shard long, keys binary"
        )
        requests_df = requests_df.withColumn(
            "copy", F.expr(f"int(pmod(xxhash64(batch), {num_replicas}))")
        )
        shards_df = model.shards.withColumn(
            "copy", F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        requests_with_shards = requests_df.groupBy("shard", "copy").cogroup(
            shards_df.groupBy("shard", "copy")
        )
        return materialize_to_storage(
            requests_with_shards.applyInArrow(
                probe_shard, "batch long, shard long, levels binary"
            ),
            "zstd",
        )

    token_schema = StructType.fromDDL("lengths binary, words binary, tokens binary")
    packed_schema = StructType(
        [StructField("docs", ArrayType(metrics_schema)), *token_schema]
    )
    batches_df = materialize_to_storage(
        input_df.mapInArrow(pack_batches, packed_schema).withColumn(
            "batch", F.monotonically_increasing_id()
        ),
        "zstd",
    )
    # Salt the requests and replicate each shard enough times to keep the requests per replica small in each wave.
    num_replicas = batches_df.count() // (_WAVES * num_shards) + 1
    responses_df = reduce(DataFrame.union, map(run_lookup_wave, range(_WAVES)))
    batches_with_responses = batches_df.groupBy("batch").cogroup(
        responses_df.groupBy("batch")
    )
    # Materializing makes every passthrough column nullable, and Spark requires an exact match with the declared schema.
    stored_schema = batches_df.schema["docs"].dataType.elementType
    return batches_with_responses.applyInArrow(
        score_batch, StructType([*stored_schema]).add("score", "double")
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and the number of tokens in each text."""
    words, token_ids, offsets = arrays.split_words(
        pc.ascii_lower(texts.view(pa.string()))
    )
    return (
        pa.concat_arrays([words, pa.array([b""])]),
        np.insert(token_ids, offsets[1:], len(words)),
        np.diff(offsets) + 1,
    )


def _extend_context_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return arrays.mix64(context * arrays.GOLDEN_GAMMA + word.astype(np.uint32))


def _iter_ngrams(
    hashes: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, yield the key of the n-gram ending at each token and whether it fits in its text."""
    positions = arrays.expand_counts(lengths)[1]
    keys = hashes
    for size in range(1, order + 1):
        if size > 1:
            keys = _extend_context_hash(np.roll(keys, 1), hashes)
        yield keys, positions >= size - 2


def _ngram_keys(records: np.ndarray) -> np.ndarray:
    return _extend_context_hash(records["context"], records["word"])


def _entry_keys(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records["key"])


def _build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _sum_by_key(records: np.ndarray, key_fn: KeyFunction) -> np.ndarray:
    """Group records by key and sum the count fields, which are identified by their signed integer dtype."""
    keys = key_fn(records)
    sort_indices = np.argsort(keys)
    starts = np.flatnonzero(arrays.changes(keys[sort_indices]))
    sums = records.take(sort_indices[starts])
    for name in (
        name for name in records.dtype.names if records.dtype[name].kind == "i"
    ):
        sums[name] = np.diff(
            arrays.lengths_to_offsets(records[name][sort_indices])[
                np.append(starts, len(sort_indices))
            ]
        )
    return sums


def _aggregate_bucket(parts: Iterator[np.ndarray], key_fn: KeyFunction) -> np.ndarray:
    """Aggregate a bucket incrementally, so a hot key present in every batch uses no more memory than any other."""
    partial_sums = (
        _sum_by_key(batch, key_fn)
        for batch in rebatch_records(parts, _AGGREGATION_BATCH_SIZE)
    )
    return reduce(
        lambda acc, batch: _sum_by_key(concat_records([acc, batch]), key_fn),
        partial_sums,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 2 * arrays.BATCH_BYTES):
        words, token_ids, _ = _tokenise(batch["text"])
        yield pa.record_batch({"word": words, "count": np.bincount(token_ids)})


def _count_ngrams(
    size: int, exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words, token_ids, lengths = _tokenise(batch["text"])
        hashes = arrays.hash_texts(words.to_numpy(zero_copy_only=False))
        *_, (context_keys, _) = _iter_ngrams(hashes[token_ids], lengths, size - 1)
        contexts, context_ids = (
            (hashes, token_ids.astype(np.int64))
            if size == 2
            else arrays.dictionary_encode(context_keys)
        )
        # Encode each n-gram as one batch-local integer, since integers sort much faster than structured records.
        ngram_ids = (np.roll(context_ids, 1) << 32 | token_ids)[
            arrays.expand_counts(lengths)[1] >= size - 2
        ]
        ngram_ids, counts = np.unique(ngram_ids, return_counts=True)
        fields = {
            "context": contexts[ngram_ids >> 32],
            "word": hashes[ngram_ids & 0xFFFFFFFF],
            "count": counts,
        }
        yield exchange.pack(_build_records(_NGRAM_DTYPE, **fields))


def _build_shard(shard: int, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    entries = _aggregate_bucket(parts, _entry_keys)
    types = np.where(entries["kept"] > 0, entries["count"] - entries["kept"], 0)
    cells = bloom.build_shard(
        _entry_keys(entries), [entries["discounted"], entries["kept"], types]
    )
    yield pa.record_batch(
        {"shard": [shard], "size": [len(cells)], "cells": [cells.tobytes()]}
    )


def _lookup_levels(
    cells: np.ndarray, bounds: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Run a ``Lookup`` against the filter. A key missing from one table cannot be in the next, so it is skipped."""
    levels = np.zeros((len(keys), 3), np.uint8)
    active_indices = np.arange(len(keys))
    for table in range(3):
        table_levels = bloom.read_levels(cells, bounds, keys[active_indices], table)
        levels[active_indices, table], active_indices = (
            table_levels,
            active_indices[table_levels > 0],
        )
    return levels


def _compute_metrics(
    batch: pa.RecordBatch, common_words: pa.Table, smoothed_tokens: float
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the ``_METRICS_SCHEMA`` columns, computed from the common words only, and the token hashes."""
    words, token_ids, lengths = _tokenise(batch["text"])
    hashes = arrays.hash_texts(words.to_numpy(zero_copy_only=False))
    positions = np.empty(len(words), np.int64)
    sort_indices = np.argsort(hashes.view(np.int64))
    positions[sort_indices] = np.searchsorted(
        common_words["hash"].to_numpy(), hashes.view(np.int64)[sort_indices]
    )
    candidates = common_words.take(
        pa.array(positions, mask=positions == len(common_words))
    )
    counts = (
        pc.if_else(pc.equal(candidates["word"], words), candidates["count"], 0)
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[token_ids]
    offsets = arrays.lengths_to_offsets(lengths)
    rare_offsets = arrays.lengths_to_offsets(is_rare)[offsets]
    columns = {
        "row": batch["row"],
        "n_tokens": lengths,
        "n_known": lengths - np.diff(rare_offsets),
        "base_score": np.add.reduceat(
            np.log10((counts + 0.5) / smoothed_tokens)[token_ids], offsets[:-1]
        ),
        "rare_words": arrays.list_array(words.take(token_ids[is_rare]), rare_offsets),
    }
    return pa.record_batch(columns), hashes[token_ids]


def _with_score(
    batch: pa.RecordBatch,
    hashes: np.ndarray,
    lookup: Lookup,
    order: int,
    smoothed_tokens: float,
) -> pa.RecordBatch:
    def lookup_stats(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the discounted count, ``kept`` and ``types`` per token, probing each distinct selected key once."""
        positions = np.flatnonzero(mask)
        distinct_keys, key_indices = arrays.dictionary_encode(keys.take(positions))
        stats = np.zeros((3, len(keys)))
        for stat, levels in zip(stats, lookup(distinct_keys).T):
            stat[positions] = bloom.LEVEL_COUNTS.take(levels).take(key_indices)
        return stats

    lengths = batch["n_tokens"].to_numpy()
    ngrams = _iter_ngrams(hashes, lengths, order)
    count, kept, types = lookup_stats(*next(ngrams))
    probability = np.minimum((count + 0.5) / smoothed_tokens, 1)
    for keys, is_complete in ngrams:
        has_context = is_complete & np.roll(types > 0, 1)
        context_kept = np.roll(kept, 1) * has_context
        context_types = np.where(has_context, np.roll(types, 1), 1)
        # An n-gram cannot be more frequent than its context or its suffix. This bound removes most false positives.
        max_count = np.minimum(count, context_kept)
        count, kept, types = lookup_stats(keys, max_count > 0)
        probability = (np.minimum(count, max_count) + context_types * probability) / (
            context_kept + context_types
        )
    scores = np.add.reduceat(
        np.log10(probability), arrays.lengths_to_offsets(lengths)[:-1]
    )
    return batch.append_column("score", pa.array(scores))
