"""Equi-join helpers, including null-safe joins and skew-tolerant lookup joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.skew import hot_key_condition, shuffle_partitions
from turnout.settings import BROADCAST_BYTES
from turnout.workspace import estimate_size_bytes, requires_shuffle, materialize

# IDs are grouped into about 2**14 range buckets, and the scan skips the widest gaps between them.
_BAND_BITS = 14
_SKIPPED_GAPS = 200

# Bloom filter sizing: keys per 64-bit word (if the size limit allows) and bits set per key.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | Mapping[str, str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join using null-safe equality, so that null keys match as they do in ``groupBy``.

    ``keys`` lists shared columns or maps left columns to right columns, and defaults to all shared columns.
    The left join keys are kept. Any other column present on both sides gets the suffix ``_x`` or ``_y``.
    """
    if keys is None:
        keys = [name for name in left.columns if name in right.columns]
    key_map = dict(keys) if isinstance(keys, Mapping) else {name: name for name in keys}
    if not key_map:
        raise ValueError("A join needs at least one key.")
    right = right.toDF(
        *[
            f"_right_{name}" if name in key_map.values() else name
            for name in right.columns
        ]
    )
    collisions = (
        []
        if how.endswith(("semi", "anti"))
        else [name for name in left.columns if name in right.columns]
    )
    if collisions:
        left = left.withColumnsRenamed(
            {name: f"{name}_x" for name in collisions if name not in key_map}
        )
        right = right.withColumnsRenamed({name: f"{name}_y" for name in collisions})
    condition = F.expr(
        " AND ".join(
            f"`{left_key}` <=> `_right_{right_key}`"
            for left_key, right_key in key_map.items()
        )
    )
    return left.join(right, condition, how).drop(
        *[f"_right_{name}" for name in key_map.values()]
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the broadcast threshold."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES.value(df.sparkSession)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed fact table to a materialized lookup table. Null keys never match.

    A small enough lookup is broadcast to avoid shuffling the facts.
    """
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting hot keys in the facts and replicating their lookup rows.

    Falls back to Spark's adaptive skew join if detecting hot keys would compute the facts twice.
    """
    keys = list(keys)
    is_hot = (
        None
        if facts.isStreaming or requires_shuffle(facts)
        else hot_key_condition(facts, keys)
    )
    if is_hot is None:
        return facts.join(lookup, keys, how)
    num_salts = shuffle_partitions(facts)
    # Salt by partition ID, which, unlike a random salt, is stable across task retries.
    salted = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], store: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the keys of the materialized ``build_df``.

    Uses a Bloom filter capped at the broadcast threshold, so only possible matches need a shuffle to be verified.
    Set ``store`` to materialize the filter when the result is evaluated more than once.
    """
    max_words = BROADCAST_BYTES.value(df.sparkSession) // 8
    if max_words < 1:
        return df, df.limit(0)
    key_hash = F.xxhash64(
        *[F.col(f"`{key}`").try_cast(df.schema[key].dataType) for key in keys]
    )
    word_id = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
        build_df.count() // _KEYS_PER_WORD + 1, max_words
    )
    bit_offsets = [
        F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets],
    )
    bloom_df = build_df.groupBy(word_id.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(
        F.broadcast(materialize(bloom_df) if store else bloom_df),
        word_id == F.col("_word"),
        "left",
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def anti_join_on_keys(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose keys are not in ``changes``, using a null-safe anti join that shuffles few of them."""
    if is_broadcastable(changes):
        return null_safe_join(
            existing, F.broadcast(changes.select(*keys)), keys, "anti"
        )
    candidates, unmatched = _split_by_bloom_filter(existing, changes, keys)
    return null_safe_join(candidates, changes.select(*keys), keys, "anti").unionByName(
        unmatched
    )


def semi_join_on_id(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return existing rows whose integer ``key`` occurs in ``incoming``.

    The incoming IDs are first summarized as a few hundred ranges. That predicate is pushed down to the scan, so
    a small batch reads little of a table that is sorted by its key. A large batch shuffles little more than
    the matching rows.
    """
    ids = materialize(incoming.select(key).dropna().distinct())
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return existing.limit(0)
    bucket = F.shiftright(key, max(0, (max_id - min_id).bit_length() - _BAND_BITS))
    buckets = sorted(
        tuple(row)[1:]
        for row in ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = sorted(
        ((before[1], after[0]) for before, after in pairwise(buckets)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted([min_id, *chain(*gaps[:_SKIPPED_GAPS]), max_id])
    in_range = " OR ".join(
        f"({key} >= {lower}L AND {key} <= {upper}L)"
        for lower, upper in batched(bounds, 2)
    )
    candidates = existing.filter(in_range)
    if not is_broadcastable(ids):
        candidates, _ = _split_by_bloom_filter(candidates, ids, [key], store=True)
    return join_lookup(candidates, ids, [key], "semi")
