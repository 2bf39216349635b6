"""Exact intersection sizes for all pairs of sets that share at least two members.

Candidate pairs are generated from shared members, which are handled according to their frequency:

- Most members belong to few sets. Their pairs are enumerated directly, with bounded work per membership,
  and only once for all members that belong to the same sets.
- A *hub*, such as an address registered for nearly every event, would pair nearly all sets even though
  most share nothing else. Hubs are therefore counted afterwards, by intersecting the two sets' short hub
  lists. Sets that share only hubs are still found: the less frequent of two shared hubs generates the
  pair with weight 0, considering only those of its sets that also contain a more frequent hub.
- The pairs of any other frequent member are split into tiles of bounded size and distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.joins import join_lookup
from turnout.operators.skew import shuffle_partitions
from turnout.workspace import get_default_parallelism, materialize, spread

# Members of more sets than this have their pairs generated in tiles of about this many sets per side.
TILE_SIZE = 256

# Number of the most frequent such members to count by intersection. The rest are tiled.
HUBS = 1024


def count_shared_members(
    memberships: DataFrame, tile_size: int = TILE_SIZE, hubs: int = HUBS
) -> DataFrame:
    """Return a, b (a < b) and shared from a materialized table of distinct ``member`` and ``set_id`` pairs."""
    set_counts = memberships.groupBy("member").agg(F.count("*").alias("sets"))
    frequent_members = materialize(set_counts.filter(f"sets > {tile_size}"))
    if frequent_members.isEmpty():
        return _sum_pair_weights(_generate_pairs(memberships)).filter("shared >= 2")

    top_members = frequent_members.orderBy(F.desc("sets"), "member").limit(hubs)
    hub_members = materialize(
        top_members.withColumn("hub", F.monotonically_increasing_id())
    )
    hub_memberships = join_lookup(memberships, hub_members, ["member"], "inner")
    hubs_by_set = materialize(
        hub_memberships.groupBy("set_id").agg(
            F.sort_array(F.collect_list("hub")).alias("hubs")
        )
    )

    tiled_members = materialize(frequent_members.join(hub_members, "member", "anti"))
    weighted_memberships = join_lookup(
        memberships, tiled_members, ["member"], "semi"
    ).withColumn("weight", F.lit(1))
    candidate_pairs = _generate_pairs(
        join_lookup(memberships, frequent_members, ["member"], "anti")
    )
    for tiled_memberships in map(
        materialize, (weighted_memberships, _candidate_memberships(hubs_by_set))
    ):
        if not tiled_memberships.isEmpty():
            candidate_pairs = candidate_pairs.unionByName(
                _generate_tiled_pairs(tiled_memberships, tile_size)
            )
    pairs = _sum_pair_weights(candidate_pairs)
    for side in "ab":
        pairs = join_lookup(pairs, hubs_by_set.toDF(side, f"hubs_{side}"), [side])
    total_shared_expr = (
        "shared + coalesce(array_size(array_intersect(hubs_a, hubs_b)), 0) AS shared"
    )
    return pairs.selectExpr("a", "b", total_shared_expr).filter("shared >= 2")


def _candidate_memberships(hubs_by_set: DataFrame) -> DataFrame:
    """Return zero-weight memberships that generate a candidate pair for any two sets sharing two hubs.

    A hub can group its sets by each more frequent hub, which gives no false positives but duplicates pairs when
    hubs overlap heavily. Or it can put them all in one group, under partner -1. Each hub uses the cheaper strategy.
    """
    hubs = hubs_by_set.selectExpr(
        "set_id", "hubs", "posexplode(hubs) AS (place, hub)"
    ).filter("place > 0")
    candidates = hubs.selectExpr(
        "set_id", "hub", "explode(slice(hubs, 1, place) || array(-1L)) AS partner"
    )
    candidates = candidates.withColumn("apart", F.col("partner") >= 0)
    group_sizes = candidates.groupBy("hub", "apart", "partner").count()
    costs = group_sizes.groupBy("hub", "apart").agg(
        F.expr("sum(count * (count + 1D)) AS cost")
    )
    best_strategies = materialize(
        costs.groupBy("hub").agg(F.min_by("apart", "cost").alias("apart"))
    )
    selected = join_lookup(candidates, best_strategies, ["hub", "apart"], "semi")
    return selected.selectExpr(
        "struct(hub, partner) AS member", "set_id", "0 AS weight"
    )


def _generate_pairs(memberships: DataFrame) -> DataFrame:
    """Generate weighted set pairs for infrequent members, whose sets fit in a single tile."""
    set_lists = memberships.groupBy("member").agg(
        F.sort_array(F.collect_list("set_id")).alias("sets")
    )
    return _pairs_within_lists(
        set_lists.filter("size(sets) > 1")
        .groupBy("sets")
        .agg(F.count("*").alias("weight"))
    )


def _generate_tiled_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Generate weighted set pairs for frequent members, distributing their tiles across tasks."""
    bucket_counts = memberships.groupBy("member").agg(
        F.ceil(F.count("*") / tile_size).alias("strips")
    )
    buckets = materialize(
        join_lookup(memberships, materialize(bucket_counts), ["member"], "inner")
        .groupBy(
            "member",
            "weight",
            "strips",
            F.expr("pmod(xxhash64(set_id), strips) AS strip"),
        )
        .agg(F.sort_array(F.collect_list("set_id")).alias("sets"))
    )
    replicated = buckets.selectExpr("*", "explode(sequence(0, strips - 1)) AS other")
    rows = replicated.filter("strip < other").selectExpr(
        "member", "strip AS i", "other AS j", "sets AS rows", "weight"
    )
    columns = replicated.filter("other < strip").selectExpr(
        "member", "other AS i", "strip AS j", "sets AS columns"
    )
    # Tiles are small but expensive to process. An explicit partition count stops AQE from coalescing them by size.
    tile_keys = ["member", "i", "j"]
    num_partitions = max(get_default_parallelism(rows), shuffle_partitions(rows))
    cross_bucket_pairs = (
        rows.repartition(num_partitions, *tile_keys)
        .join(columns.hint("merge"), tile_keys)
        .selectExpr("weight", "columns", "explode(rows) AS one")
        .selectExpr("weight", "one", "explode(columns) AS another")
        .selectExpr("least(one, another) AS a", "greatest(one, another) AS b", "weight")
    )
    return _pairs_within_lists(spread(buckets)).unionByName(cross_bucket_pairs)


def _pairs_within_lists(set_lists: DataFrame) -> DataFrame:
    """Pair each set in a sorted list with every set after it."""
    exploded = set_lists.selectExpr(
        "weight", "sets", "posexplode(slice(sets, 1, size(sets) - 1)) AS (place, a)"
    )
    return exploded.selectExpr(
        "a", "explode(slice(sets, place + 2, size(sets))) AS b", "weight"
    )


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared"))
