"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

A negative that scores as high as the positive is often a mislabelled match, while one that scores far lower gives
no training signal. Each positive therefore defines a score window, and the top rows within it are selected. Both
positives and negatives are retrieved from the multi-index, with results identical to a brute-force search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.multi_index import build_index, search
from turnout.llm.rows import repartition_small_input, materialize_to_storage
from turnout.llm.vectors import SCALE, is_finite_vector, quantize_vector


def mine_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: int = SCALE,
) -> DataFrame:
    """Return training triplets as anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Vectors are quantized by multiplying by ``scale`` and rounding down. A row's score is its inner product with
    the anchor. An anchor's positives are the top-scoring other rows with the same label. Each positive's negatives,
    ranked from 1, are the top-scoring rows with a different label within ``window_percent`` of its score, inclusive.

    Ties are broken by ascending vec_id. A positive with a negative score has an empty window, and empty windows
    produce no rows. Rows with a null vec_id, label or vector, or a null or non-finite vector element, are
    excluded. Short vectors are zero-padded. Rows that share a vec_id are all included, but cannot be each other's
    positives. Empty input returns no rows. Additional columns are only used to evaluate ``is_anchor``.
    """
    if min(positives, negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for.")
    projected = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        "embedding",
        is_anchor.alias("anchor"),
    )
    valid_rows = repartition_small_input(projected).filter(
        F.isnotnull("id") & F.isnotnull("label") & is_finite_vector()
    )
    row_id = F.monotonically_increasing_id().alias("number")
    label_hash = F.xxhash64("label").alias("label")
    quantized = materialize_to_storage(
        valid_rows.select(
            row_id,
            "id",
            label_hash,
            quantize_vector(scale=scale).alias("vector"),
            "anchor",
        )
    )
    index = build_index(quantized)

    anchors = materialize_to_storage(
        quantized.filter("anchor").selectExpr(
            "number AS query", "id", "label", "vector"
        )
    )
    unbounded_queries = anchors.selectExpr(
        "*", f"array({-(2**63) + 1}L) AS lows", f"array({2**63 - 1}L) AS highs"
    )
    ranked_positives = F.sort_array(
        F.collect_list(F.struct("rank", "id", "score"))
    ).alias("positives")
    positive_matches = (
        search(index, unbounded_queries, positives, same_label=True)
        .groupBy("query")
        .agg(ranked_positives)
    )

    bound_exprs = [
        f"transform(positives, one -> bigint({round_fn}(cast(one.score AS decimal(19)) * {percent} / 100))) AS {name}"
        for name, round_fn, percent in zip(
            ("lows", "highs"), ("ceil", "floor"), window_percent
        )
    ]
    bounded_queries = materialize_to_storage(
        anchors.join(positive_matches, "query").selectExpr("*", *bound_exprs)
    )
    negative_matches = search(
        index, bounded_queries.drop("positives"), negatives, same_label=False
    )
    positive_pairs = bounded_queries.selectExpr(
        "query", "id AS anchor_id", "posexplode(positives) AS (window, positive)"
    )
    return negative_matches.join(positive_pairs, ["query", "window"]).selectExpr(
        "anchor_id",
        "positive.id AS positive_id",
        "rank",
        "id AS negative_id",
        "positive.score AS positive_score",
        "score AS negative_score",
    )
