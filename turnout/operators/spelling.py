"""Fuzzy string matching by edit distance, using join keys to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.joins import join_lookup
from turnout.workspace import materialize


def find_closest_spelling(
    queries: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest reference text in the same block for each query that has one within ``max_distance``.

    Both inputs have columns block and text; the result adds match and distance. Ties go to the first match
    in code point order. Reference texts are split into ``max_distance + 1`` segments, so at least one appears
    unedited in a matching query, near its original position (Li, Deng, Wang and Feng, Pass-Join, 2011).
    """
    num_segments = max_distance + 1
    start = f"CAST(size * piece div {num_segments} AS int)"
    width = f"CAST(size * (piece + 1) div {num_segments} AS int) - {start}"
    index = (
        reference.selectExpr("block", "text AS match", "length(text) AS size")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece")
        .selectExpr("*", f"substring(match, {start} + 1, {width}) AS letters")
    )
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        f"struct({length_diff} AS growth, {segment} AS piece, {shift} AS shift)"
        for length_diff in offsets
        for segment in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    probes = (
        queries.selectExpr("block", "text", f"inline(array({', '.join(alignments)}))")
        .selectExpr("*", "length(text) - growth AS size")
        .filter(f"size >= 0 AND {start} + shift >= 0")
        .selectExpr(
            "block",
            "text",
            "size",
            "piece",
            f"substring(text, {start} + shift + 1, {width}) AS letters",
        )
    )
    return (
        join_lookup(
            probes, materialize(index), ["block", "size", "piece", "letters"], "inner"
        )
        .withColumn("distance", F.levenshtein("text", "match", max_distance))
        .filter("distance >= 0")
        .groupBy("block", "text")
        .agg(F.min(F.struct("distance", "match")).alias("best"))
        .select("block", "text", "best.match", "best.distance")
    )


def links_within_one_edit(texts: DataFrame) -> DataFrame:
    """Return links (block, a, b) with the same connected components as linking all texts within one edit.

    ``texts`` is a materialized table of id, block and text, where texts are ASCII letters and distinct within
    a block. Each text expands to patterns with one letter replaced by a wildcard or one wildcard inserted. Two
    texts are one edit apart if and only if they share a pattern. A pattern is shared by at most one text
    per letter, so linking each to the smallest id keeps the cost linear.
    """
    patterns = (
        _filter_by_shared_half(texts)
        .selectExpr(
            "id",
            "block",
            "CAST(text AS binary) AS text",
            "explode(sequence(0, length(text))) AS cut",
        )
        .selectExpr(
            "*", "explode(IF(cut < length(text), array(0, 1), array(0))) AS skipped"
        )
        .selectExpr(
            "id",
            "block",
            "unhex(md5(concat(substring(text, 1, cut), binary('*'), substring(text, cut + skipped + 1)))) AS pattern",
        )
    )
    min_id = F.min("id").over(Window.partitionBy("block", "pattern"))
    return patterns.select("block", F.col("id").alias("a"), min_id.alias("b")).filter(
        "a != b"
    )


def _filter_by_shared_half(texts: DataFrame) -> DataFrame:
    """Prune the many texts that cannot match: texts one edit apart must share their first or last half."""
    halves = texts.selectExpr(
        "*", "explode(array(length(text), length(text) - 1)) AS size"
    ).selectExpr(
        "id",
        """explode(array(
            xxhash64(block, size, 'first', left(text, CAST(size div 2 AS int))),
            xxhash64(block, size, 'last', right(text, CAST(size div 2 AS int)))
        )) AS half""",
    )
    shared_halves = materialize(halves.groupBy("half").count().filter("count > 1"))
    return texts.join(
        join_lookup(halves, shared_halves, ["half"], "semi"), "id", "semi"
    )
