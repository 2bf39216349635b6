"""Sparse bitmaps for exact set unions and distinct counts without the original member values.

Members get integer ids, and each set is stored as bitmap rows: ``bits`` holds the 64 members of one ``word``, and
empty words are omitted. A union is a bitwise aggregate that supports map-side partial aggregation, and a large
set can span any number of tasks. Spark's built-in bitmap functions would use 4 KiB per sparsely populated word.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.groups import top_per_key
from turnout.operators.joins import join_lookup
from turnout.operators.skew import hot_key_condition
from turnout.workspace import materialize, create_small_dataframe


def with_member_numbers(df: DataFrame, member_col: str) -> DataFrame:
    """Deduplicate rows and add a member id, ``number``, assigned in sort order so that similar members share words.

    Ids are consecutive within a partition, and gaps between partitions cost nothing in a sparse bitmap. Rows are
    shuffled once by member. Hot-key rows bypass that shuffle and get their id from a lookup join.
    """
    is_hot = hot_key_condition(df, [member_col], complete=True)
    packed_df = df.select(
        member_col, F.struct(*df.drop(member_col).columns).alias("row")
    )
    if is_hot is not None:
        hot_df = materialize(df.filter(is_hot).distinct())
        packed_df = packed_df.filter(~is_hot).unionByName(
            hot_df.select(member_col).distinct(), allowMissingColumns=True
        )
    grouped_df = (
        packed_df.repartitionByRange(member_col)
        .groupBy(member_col)
        .agg(F.collect_set("row").alias("rows"))
    )
    members_df = materialize(
        grouped_df.sortWithinPartitions(member_col).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    numbered_df = members_df.select(member_col, F.inline("rows"), "number")
    if is_hot is None:
        return numbered_df
    return numbered_df.unionByName(
        join_lookup(
            hot_df, materialize(members_df.filter(is_hot).drop("rows")), [member_col]
        )
    )


def build_bitmaps(numbered_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bitmap of the member ids for each key."""
    return union_bitmaps(
        numbered_df.selectExpr(
            *keys, "number div 64 AS word", "shiftleft(1L, int(number % 64)) AS bits"
        ),
        keys,
    )


def union_bitmaps(bitmaps_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return bitmaps_df.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def count_union(bitmaps_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the distinct ``members`` in the union of each key's sets."""
    return (
        union_bitmaps(bitmaps_df, keys)
        .groupBy(*keys)
        .agg(F.expr("nvl(sum(bit_count(bits)), 0) AS members"))
    )


class _CandidateSets:
    """The sets whose cardinality upper bound meets their group's threshold. No other set can add that many members."""

    def __init__(
        self, bitmaps_df: DataFrame, group_col: str, keys: Sequence[str], picks: int
    ):
        self._bitmaps = bitmaps_df
        self._group = group_col
        self._names = [group_col, *keys]
        # A member in several rows of a set is overcounted, which only loosens the upper bound.
        self._bounds = materialize(
            bitmaps_df.groupBy(*self._names).agg(
                F.expr("sum(bit_count(bits)) AS bound")
            )
        )
        largest_df = top_per_key(
            self._bounds, [group_col], [F.desc("bound")], picks, "place"
        )
        self.floors, self._bands = {}, []
        self.admit(dict(largest_df.groupBy(group_col).agg(F.min("bound")).collect()))

    def admit(self, gains: Mapping) -> None:
        """Lower each group's threshold to half its gain, leaving room for later picks, and materialize new candidates."""
        thresholds = {
            group: max(1, min(gain // 2, self.floors.get(group, gain)))
            for group, gain in gains.items()
        }
        schema = self._bounds.selectExpr(
            self._group, "0L AS floor", "bigint(NULL) AS ceiling"
        ).schema
        limits = [
            (group, threshold, self.floors.get(group))
            for group, threshold in thresholds.items()
        ]
        bounds_df = join_lookup(
            self._bounds,
            create_small_dataframe(self._bounds.sparkSession, limits, schema),
            [self._group],
        )
        new_keys_df = materialize(
            bounds_df.filter("bound >= floor AND nvl(bound < ceiling, true)").select(
                *self._names
            )
        )
        self._bands.append(
            materialize(
                union_bitmaps(
                    join_lookup(self._bitmaps, new_keys_df, self._names, "semi"),
                    self._names,
                )
            )
        )
        self.floors = thresholds

    def sets(self) -> DataFrame:
        return reduce(DataFrame.union, self._bands)


def greedy_cover(
    bitmaps_df: DataFrame, group_col: str, keys: Sequence[str], picks: int
) -> DataFrame:
    """Select up to ``picks`` sets per group by greedy maximum coverage, breaking ties by ``keys``.

    Returns each pick's rank, members, marginal gain (``added``), cumulative ``reach`` and the group's ``total``. Each
    pass handles all groups. Groups must be few because picks are collected to the driver, and groups and keys must
    be non-null. All sets are eligible, but a set is only re-evaluated once it could match its group's best gain.
    """
    spark = bitmaps_df.sparkSession
    candidates = _CandidateSets(bitmaps_df, group_col, keys, picks)
    agg_exprs = [
        F.expr("sum(bit_count(bits)) AS members"),
        F.expr("sum(bit_count(bits & ~nvl(reached, 0))) AS added"),
    ]
    schema = (
        candidates.sets()
        .selectExpr(group_col, *keys, "0L AS members", "0L AS added", "0 AS pick")
        .schema
    )
    selected_rows, pick = [], 1
    while pick <= picks:
        candidates_df = candidates.sets()
        with_coverage_df = candidates_df.withColumn("reached", F.lit(0))
        if selected_rows:
            selected_df = join_lookup(
                candidates_df,
                create_small_dataframe(spark, selected_rows, schema),
                [group_col, *keys],
                "semi",
            )
            covered_df = materialize(
                union_bitmaps(selected_df, [group_col]).withColumnRenamed(
                    "bits", "reached"
                )
            )
            with_coverage_df = join_lookup(
                candidates_df, covered_df, [group_col, "word"]
            )
        gains_df = (
            with_coverage_df.groupBy(group_col, *keys)
            .agg(*agg_exprs)
            .filter("added > 0")
        )
        best_rows = (
            top_per_key(gains_df, [group_col], [F.desc("added"), *keys], 1, "pick")
            .drop("pick")
            .collect()
        )
        best_gains = dict.fromkeys(candidates.floors, 0) | {
            row[group_col]: row.added for row in best_rows
        }
        if any(
            max(best_gains[group], 1) < threshold
            for group, threshold in candidates.floors.items()
        ):
            candidates.admit(best_gains)
            continue
        if not best_rows:
            break
        selected_rows += [(*row, pick) for row in best_rows]
        pick += 1
    cumulative_reach = F.sum("added").over(
        Window.partitionBy(group_col).orderBy("pick")
    )
    totals_df = count_union(bitmaps_df, [group_col]).withColumnRenamed(
        "members", "total"
    )
    return (
        create_small_dataframe(spark, selected_rows, schema)
        .withColumn("reach", cumulative_reach)
        .join(totals_df, group_col)
    )
