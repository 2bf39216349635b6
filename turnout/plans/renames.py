"""Detect renamed feed fields from their values and backfill the records that were loaded with nulls as a result.

Each field is compared with each column of the loaded registrations on two frequency distributions: values and
*format patterns*, such as 99999-9999 for a ZIP+4. Values distinguish event names from cities, while patterns still
match IDs and timestamps, whose values are always new.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.joins import join_lookup
from turnout.operators.tasks import (
    repartition_for_rows,
    materialize_with_sized_shuffles,
)
from turnout.plans.drift import store_whole_records
from turnout.sinks.tables import publish_table
from turnout.sources.feed import (
    FIELD_TO_COLUMN,
    RECORD_COLUMNS,
    read_responses,
    cast_record_columns,
)
from turnout.sources.tables import InputError, read_table
from turnout.workspace import materialize, spread

# Identical format pattern distributions alone give a similarity of 0.5.
MIN_SIMILARITY = 0.4

# A feed with more renamed fields than this is assumed to encode data in its field names and is rejected.
MAX_RENAMES = 200

# This many individual values count as one full record when sizing partitions.
_VALUES_PER_ROW = len(RECORD_COLUMNS)

_FIELD_MAP_EXPR = "cast(record AS map<string, variant>)"


def _variant_to_string(value: Column) -> Column:
    """Cast a variant to a string, returning null for a JSON null, array or object."""
    return F.when(
        ~F.substring(F.schema_of_variant(value), 1, 3).isin("ARR", "OBJ"),
        value.cast("string"),
    )


def _format_pattern(column: str) -> Column:
    """Replace each digit with 9, each run of uppercase letters with A, and each run of other letters with a."""
    masked = F.regexp_replace(
        F.regexp_replace(column, r"[\p{L}&&[^\p{Lu}]]+", "a"), r"\p{Lu}+", "A"
    )
    return F.translate(masked, "012345678", "9" * 9)


def _profile_values(values: DataFrame, group_key: str, row_count: float) -> DataFrame:
    """Compute the relative frequency (``share``) of each hashed value or format pattern (``trait``) per group.

    IDs and timestamps are nearly all distinct, so ``values`` must already be partitioned for ``row_count`` records.
    """
    counts = materialize_with_sized_shuffles(
        values.filter("text IS NOT NULL").groupBy(group_key, "text").count(), row_count
    )
    pattern_hash = F.xxhash64(F.lit("outline"), _format_pattern("text")).alias("trait")
    by_pattern = materialize(
        spread(counts, megabytes_per_core=4)
        .groupBy(group_key, pattern_hash)
        .agg(F.sum("count").alias("count"))
    )
    by_value = counts.select(
        group_key, F.xxhash64(F.lit("value"), "text").alias("trait"), "count"
    )
    totals = materialize(
        by_pattern.groupBy(group_key).agg(F.sum("count").alias("total"))
    )
    return join_lookup(by_value.union(by_pattern), totals, [group_key]).selectExpr(
        group_key, "trait", "count / total AS share"
    )


def match_fields_to_columns(
    records: DataFrame, registrations: DataFrame, min_likeness: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each feed field with its record count, best-matching column and similarity (``likeness``, 0 to 1).

    Similarity is the overlap of the two distributions, averaged over values and format patterns. Ties are broken by
    column name. For an unexpected field, ``stands_for`` names the matched column's expected field if the similarity
    is at least ``min_likeness`` and no record contains both. A field with no scalar values matches no column.
    """
    fields = spread(records).withColumn("members", F.expr(_FIELD_MAP_EXPR))
    presence_bits = [
        F.map_contains_key("members", field).cast("int") * 2**bit
        for bit, field in enumerate(FIELD_TO_COLUMN)
    ]
    fields = fields.withColumn("company", sum(presence_bits)).select(
        "company", F.explode("members").alias("member", "value")
    )
    fields = materialize(
        fields.select(
            "member", "company", _variant_to_string(F.col("value")).alias("text")
        )
    )

    string_columns = {name: F.col(name).cast("string") for name in RECORD_COLUMNS}
    string_columns["changed_at"] = F.translate(string_columns["changed_at"], " ", "T")
    feed_count = fields.count() / _VALUES_PER_ROW
    loaded_count = registrations.count()
    loaded = repartition_for_rows(registrations.select(*RECORD_COLUMNS), loaded_count)
    loaded = loaded.withColumns(string_columns).unpivot(
        [], list(RECORD_COLUMNS), "column", "text"
    )
    best_matches = (
        _profile_values(
            repartition_for_rows(fields.select("member", "text"), feed_count),
            "member",
            feed_count,
        )
        .join(
            _profile_values(loaded, "column", loaded_count).withColumnRenamed(
                "share", "loaded_share"
            ),
            "trait",
        )
        .groupBy("member", "column")
        .agg(F.expr("round(sum(least(share, loaded_share)) / 2, 9) AS likeness"))
        .groupBy("member")
        .agg(
            F.expr("min_by(column, struct(-likeness, column)) AS resembles"),
            F.max("likeness").alias("likeness"),
        )
    )

    position = F.array_position(F.lit(list(RECORD_COLUMNS)), F.col("resembles")).cast(
        "int"
    )
    is_rename = (
        ~F.col("expected")
        & (F.col("likeness") >= min_likeness)
        & (F.bit_get("company", position - 1) == 0)
    )
    return (
        fields.groupBy("member")
        .agg(F.count("*").alias("present"), F.bit_or("company").alias("company"))
        .join(
            materialize_with_sized_shuffles(best_matches, feed_count + loaded_count),
            "member",
            "left",
        )
        .withColumn("expected", F.col("member").isin(*FIELD_TO_COLUMN))
        .withColumn(
            "stands_for",
            F.when(is_rename, F.element_at(F.lit(list(FIELD_TO_COLUMN)), position)),
        )
        .selectExpr(
            "member",
            "expected",
            "present",
            "resembles",
            "nvl(likeness, 0) AS likeness",
            "stands_for",
        )
    )


def feed_member_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    min_likeness: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match each feed field to a column by its values to detect renamed or swapped fields."""
    registrations = read_table(spark, data_dir, "registrations")
    records = store_whole_records(read_responses(spark, data_dir, folder), output_dir)
    return match_fields_to_columns(records, registrations, min_likeness)


def apply_renames(records: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Convert raw records to typed records. ``renames`` maps each new field name to the expected field it replaces.

    Each column takes the expected field's value, falling back to the first non-null renamed field in name order.
    """

    def coalesce_aliases(expected_field: str) -> Column:
        names = [
            expected_field,
            *sorted(name for name in renames if renames[name] == expected_field),
        ]
        return F.coalesce(
            *[
                _variant_to_string(F.try_element_at("members", F.lit(name)))
                for name in names
            ]
        )

    columns = [
        coalesce_aliases(field).alias(column)
        for field, column in FIELD_TO_COLUMN.items()
    ]
    fields = spread(records).withColumn("members", F.expr(_FIELD_MAP_EXPR))
    return cast_record_columns(
        fields.select("response_id", "record_no", *columns, "fetched_at")
    )


def feed_recovered_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    min_likeness: float = MIN_SIMILARITY,
) -> DataFrame:
    """Publish the feed's typed records, with renamed fields restored, as a table that the reports can read.

    The table is built from the stored raw records, so earlier loads are backfilled without their original responses.
    The applied renames are recorded in the edition's metadata.
    """
    registrations = read_table(spark, data_dir, "registrations")
    records = store_whole_records(read_responses(spark, data_dir, folder), output_dir)
    detected_renames = (
        match_fields_to_columns(records, registrations, min_likeness)
        .select("member", "stands_for")
        .dropna()
    )
    renames = dict(detected_renames.head(MAX_RENAMES + 1))
    if len(renames) > MAX_RENAMES:
        raise InputError(
            f"Unusable input: over {MAX_RENAMES} members of the feed seem to be renamed ones."
        )
    return publish_table(
        apply_renames(records, renames),
        output_dir,
        "recovered_records",
        {"renames": renames},
    )
