"""Size-balanced sharding that co-locates similar documents, using a k-d tree over their metadata.

Each leaf is a shard. Nodes are split along their widest dimension at the byte-weighted median; for an odd shard
count, the split point shifts proportionally. Medians are exact: each pass builds a byte histogram with a fixed
number of bins per node and narrows the search to the bin containing the split point. All nodes of a level are
searched together, and the splits are never collected to the driver. Only Spark SQL expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from turnout.llm.rows import (
    pack_passthrough_columns,
    column,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
    text_or_empty,
)
from turnout.operators.joins import join_lookup
from turnout.operators.skew import shuffle_partitions
from turnout.settings import Setting
from turnout.sinks.editions import Output
from turnout.sources.tables import InputError

DIMENSIONS = ("lang", "source", "n_chars")

# Per-row overhead in a shard: the length prefix stored before the text.
ROW_BYTES = 8

# A key is a coordinate followed by tie-breaker bits, so that rows sharing a frequent value can still be split.
_COORDINATE_BITS, _TIE_BITS = 18, 44
_KEY_UPPER_BOUND = 2 ** (_COORDINATE_BITS + _TIE_BITS)

# A split skips a duplicate group if it would otherwise miss its target by more than this fraction of a shard.
_TOLERANCE = 0.02

# Number of histogram bins per node in each pass of the median search.
MEDIAN_BINS = Setting("spark.turnout.llm.medianBins", 16_384)

_BAND_ROWS = 1_000_000


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1024**3,
    dimensions: Sequence[str] = DIMENSIONS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row: ``keep``, size, text_crc32, shard and slot (consecutive from 0 per shard).

    Nodes are split until they reach ``target_bytes``, or until there are ``shards`` leaves if specified.
    Numeric dimensions are log-scaled and other types are hashed. Slots are assigned in hash order.

    Duplicate texts form one weighted point and share a shard. If a duplicate group straddles a median, it goes to
    the right child and the split point advances past it, keeping both sides balanced. A group is only split if it
    is larger than a whole shard, since no balanced shard could hold it.

    Null text is treated as empty, and a null dimension as a regular value. Ties are broken by hashes of text and
    doc_id. Rows that match on both are treated as ordinary duplicates and get their slots in arbitrary order.
    With too few documents some shards stay empty, and a single very long text can exceed the shard size. Empty
    input returns no rows, and an output column replaces a passthrough column of the same name. A missing
    dimension raises ``InputError``.
    """
    if missing_cols := [
        name for name in dimensions if name.lower() not in map(str.lower, docs.columns)
    ]:
        raise InputError(
            f"Unusable input: the documents lack {', '.join(missing_cols)}, by which they are to be sharded."
        )
    text = text_or_empty()
    df = materialize_to_storage(
        repartition_small_input(docs).select(
            pack_passthrough_columns(keep),
            (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.xxhash64(text, "doc_id").alias("lot"),
            F.spark_partition_id().alias("origin"),
            F.array(*[_dimension_coordinate(docs, name) for name in dimensions]).alias(
                "point"
            ),
        )
    )
    axes = range(len(dimensions))
    extents = F.array(
        *[
            F.struct(F.min(F.get("point", axis)), F.max(F.get("point", axis)))
            for axis in axes
        ]
    )
    row_count, total_bytes, max_row_bytes, extents = df.agg(
        F.count("*"), F.sum("size"), F.max("size"), extents
    ).first()
    shards = (
        max(1, -(-(total_bytes or 0) // target_bytes)) if shards is None else shards
    )
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    if row_count:
        sharded_df = _descend(
            materialize_to_storage(
                _with_dimension_keys(df, extents, total_bytes / shards)
            ),
            shards,
            axes,
            _TOLERANCE * total_bytes / shards,
        )
    else:
        sharded_df = df.withColumn("shard", F.lit(0))
    num_bands = -(-max(4 * shuffle_partitions(docs), row_count // _BAND_ROWS) // shards)
    return unpack_passthrough_columns(
        _with_slots(sharded_df, num_bands).select(
            "row", "size", "text_crc32", "shard", "slot"
        )
    )


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Publish the documents as Parquet, partitioned by shard and sorted by slot, and return the written rows.

    All input columns are preserved, except that size, text_crc32, shard and slot overwrite columns of the same name.
    """
    output = Output(docs.sparkSession, path)
    part = output.new_part()
    sharded_df = assign_shards(docs, keep=docs.columns, **options)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output.path_of(part))
    output.replace_with(part)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(*output.paths())


def _dimension_coordinate(docs: DataFrame, name: str) -> Column:
    if isinstance(docs.select(column(name)).schema[0].dataType, NumericType):
        value = F.coalesce(F.nanvl(column(name).cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.signum(value) * F.least(F.log1p(F.abs(value)), F.lit(710.0))
    return F.xxhash64(column(name)).cast("double")


def _with_dimension_keys(
    df: DataFrame, extents: Sequence[tuple[float, float]], shard_bytes: float
) -> DataFrame:
    """Add one key per dimension. Duplicates share keys, or get adjacent keys if their group exceeds ``shard_bytes``."""
    group_stats = df.groupBy("group").agg(
        F.count("*").alias("copies"),
        (F.sum("size") > shard_bytes).alias("heavy"),
        F.min(F.struct("lot", "point"))["point"].alias("group_point"),
    )
    salt_bits = _TIE_BITS // 2
    tie_breaker = F.expr(
        f"shiftrightunsigned(group, {64 - _TIE_BITS}) ^ if(heavy, shiftrightunsigned(lot, {64 - salt_bits}), 0)"
    )
    keys = []
    for axis, (low, high) in enumerate(extents):
        scaled = (F.get(F.coalesce("group_point", "point"), axis) - low) / (
            high - low or 1.0
        )
        keys.append(
            F.shiftleft(F.floor(scaled * (2**_COORDINATE_BITS - 1)), _TIE_BITS)
            + tie_breaker
        )
    joined_df = join_lookup(
        _salt_duplicate_rows(df),
        materialize_to_storage(group_stats.filter("copies > 1")),
        ["group"],
    )
    return joined_df.select(
        "row", "size", "text_crc32", "lot", F.array(*keys).alias("keys")
    )


def _salt_duplicate_rows(df: DataFrame) -> DataFrame:
    """Salt the row hash ``lot`` of duplicate rows, so that large groups can be split across shards and tasks."""
    if df.agg(F.count("*") == F.count_distinct("lot")).first()[0]:
        return df
    salted_hash = F.expr("if(number = 0, lot, xxhash64(lot, number))")
    return materialize_to_storage(
        _with_row_numbers(df, "lot", "origin")
        .withColumn("lot", salted_hash)
        .select(*df.columns)
    )


def _descend(df: DataFrame, shards: int, axes: range, tolerance: float) -> DataFrame:
    """Add the ``shard`` column by building the k-d tree level by level.

    At intermediate levels, ``shard`` identifies a node by its first shard, and ``owns`` is the node's shard count.
    """
    df = df.withColumns({"shard": F.lit(0), "owns": F.lit(shards)})
    points = df.select("shard", "owns", "size", "keys")
    for remaining_levels in reversed(range((shards - 1).bit_length())):
        splits = _find_splits(points.filter("owns > 1"), axes, tolerance)
        df = _assign_child_nodes(df, splits)
        if remaining_levels:
            points = materialize_to_storage(_assign_child_nodes(points, splits))
    return df


def _assign_child_nodes(df: DataFrame, splits: DataFrame) -> DataFrame:
    goes_right = "keys[axis] > high OR keys[axis] = passed"
    left_shards = "int((owns + 1) div 2)"
    child_exprs = {
        "shard": f"shard + if({goes_right}, {left_shards}, 0)",
        "owns": f"if({goes_right}, owns - {left_shards}, {left_shards})",
    }
    joined_df = join_lookup(
        df, splits.select("shard", "axis", "high", "passed"), ["shard"]
    )
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in child_exprs.items()}
    ).select(*df.columns)


def _find_splits(points: DataFrame, axes: range, tolerance: float) -> DataFrame:
    """Find the split point of each node along its widest axis.

    Keys up to ``high`` go to the left child, except for one optional skipped key, ``passed``. While a split is
    unresolved (``is_open``), the left child needs ``wanted`` more bytes from the ``n`` points with keys between
    ``low`` and ``high``. ``spare`` is the target size of the right child.
    """
    axis_ranges = [
        f"struct(shiftright(min(keys[{axis}]), {_TIE_BITS}) - shiftright(max(keys[{axis}]), {_TIE_BITS}) AS narrowness,"
        f" {axis} AS axis, min(keys[{axis}]) AS low, max(keys[{axis}]) AS high)"
        for axis in axes
    ]
    nodes = points.groupBy("shard", "owns").agg(
        F.expr(f"array_min(array({', '.join(axis_ranges)})) AS widest"),
        F.sum("size").alias("size"),
        F.count("*").alias("n"),
    )
    target_sizes = [
        "size * ((owns + 1) div 2 / owns) AS wanted",
        "floor(size * (owns div 2 / owns)) AS spare",
    ]
    initial_state = [*target_sizes, "bigint(NULL) AS passed", "true AS is_open"]
    splits = materialize_to_storage(
        nodes.selectExpr(
            "shard", "widest.axis", "widest.low", "widest.high", "n", *initial_state
        )
    )
    while True:
        refined_splits = _refine_splits(points, splits.filter("is_open"), tolerance)
        splits = materialize_to_storage(
            refined_splits.unionByName(splits.filter("NOT is_open"))
        )
        if splits.filter("is_open").isEmpty():
            return splits


def _refine_splits(points: DataFrame, splits: DataFrame, tolerance: float) -> DataFrame:
    """Narrow each split to the bin containing its byte target. A single key goes to the side that balances best."""
    num_bins = MEDIAN_BINS.value(points.sparkSession)
    keyed_points = join_lookup(points, splits, ["shard"], "inner").withColumn(
        "key", F.expr("keys[axis]")
    )
    bin_id = F.expr(
        f"if(n <= {num_bins}, key, (key - low) div ((high - low) div {num_bins} + 1))"
    )
    histograms = (
        keyed_points.filter("key BETWEEN low AND high")
        .groupBy("shard", "axis", "wanted", "passed", "spare", bin_id)
        .agg(
            *map(
                F.expr,
                [
                    "min(key) AS low",
                    "max(key) AS high",
                    "count(*) AS n",
                    "sum(size) AS size",
                ],
            )
        )
        .withColumn(
            "wanted",
            F.expr(
                "wanted - (sum(size) OVER (PARTITION BY shard ORDER BY low) - size)"
            ),
        )
    )
    exceeds_tolerance = (
        f"low = high AND n > 1 AND least(wanted, size - wanted) > {tolerance}D"
    )
    median_bins = histograms.filter("wanted > 0 AND wanted <= size")
    return median_bins.withColumn(
        "passes", F.expr(f"{exceeds_tolerance} AND passed IS NULL AND size < spare")
    ).selectExpr(
        "shard",
        "axis",
        "if(passes, low + 1, low) AS low",
        f"CASE WHEN passes THEN {_KEY_UPPER_BOUND} WHEN low = high AND size > 2 * wanted THEN high - 1 ELSE high END AS high",
        f"if(passes, {num_bins + 1}, n) AS n",
        "wanted",
        "spare",
        "if(passes, low, passed) AS passed",
        "passes OR low < high AS is_open",
    )


def _with_slots(df: DataFrame, num_bands: int) -> DataFrame:
    """Number each shard's rows in ``lot`` order, using hash bands so that no task processes a whole shard."""
    band = F.shiftright("lot", 64 - max(num_bands.bit_length(), 1))
    df = materialize_to_storage(
        df.select("row", "size", "text_crc32", "lot", "shard", band.alias("band"))
    )
    return _with_row_numbers(df, "shard", "band").withColumnRenamed("number", "slot")


def _with_row_numbers(df: DataFrame, group_col: str, partition_col: str) -> DataFrame:
    """Add ``number``, a zero-based row number within each group, ordered by ``partition_col`` and ``lot``.

    ``df`` must be materialized. Each group is distributed across tasks by ``partition_col``.
    """
    offset_window = Window.partitionBy(group_col).orderBy(partition_col)
    offsets = (
        df.groupBy(group_col, partition_col)
        .count()
        .withColumn("start", F.sum("count").over(offset_window) - F.col("count"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, partition_col).orderBy("lot")
    )
    return join_lookup(
        df, materialize_to_storage(offsets), [group_col, partition_col], "inner"
    ).withColumn("number", F.col("start") + local_row_number - 1)
