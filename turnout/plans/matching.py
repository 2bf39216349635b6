"""Fuzzy matching of misspelt city names and street addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.text import tokenize_street, tidy, zip5
from turnout.operators.addresses import (
    HOUSEHOLD_COLUMNS,
    filter_domestic,
    filter_by_country,
)
from turnout.operators.components import connected_components
from turnout.operators.joins import join_lookup
from turnout.operators.spelling import find_closest_spelling, links_within_one_edit
from turnout.settings import HOME_COUNTRY
from turnout.sources.tables import read_table, read_tables
from turnout.workspace import materialize


def match_towns(
    addresses: DataFrame, zip_lookup: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest known city for each city and state entered by households with a missing or unknown ZIP.

    Expects the output of ``filter_domestic``. Names are compared in upper case, using the entered state as the
    blocking key. ``matched_city`` is null if no city is within ``max_distance`` edits.
    """
    entered_cities = materialize(
        join_lookup(addresses, zip_lookup.select("zip"), ["zip"], "anti")
        .select(*HOUSEHOLD_COLUMNS)
        .distinct()
        .groupBy(
            F.upper(tidy("state")).alias("block"), F.upper(tidy("city")).alias("text")
        )
        .agg(F.count("*").alias("households"))
        .dropna()
    )
    known_cities = zip_lookup.selectExpr(
        "zip_state AS block", "upper(zip_city) AS text"
    ).dropna()
    return entered_cities.join(
        find_closest_spelling(entered_cities, known_cities, max_distance),
        ["block", "text"],
        "left",
    ).selectExpr(
        "text AS typed_city",
        "block AS typed_state",
        "households",
        "match AS matched_city",
        "distance",
    )


def recover_city_without_zip(
    spark: SparkSession,
    data_dir: str,
    home_country: str = HOME_COUNTRY,
    max_distance: int = 2,
) -> DataFrame:
    """Infer the city of households that the city report cannot match by ZIP."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return match_towns(
        filter_domestic(registrations, home_country), zip_lookup, max_distance
    )


def normalize_streets(addresses: DataFrame) -> DataFrame:
    """Return each distinct zip and street with its normalized key (zip, numbers, text).

    Variants that differ only in case, punctuation or street suffix abbreviation share a key. A street without a
    number is too ambiguous to match, so its raw text is used in the key.
    """
    normalized_text = F.array_join(tokenize_street("street"), "")
    return (
        addresses.select(zip5("zip").alias("zip"), "street")
        .dropna()
        .distinct()
        .withColumn(
            "numbers",
            F.expr("array_join(regexp_extract_all(street, '[0-9]+', 0), ' ')"),
        )
        .withColumn(
            "text",
            F.when(F.expr("numbers = ''"), F.col("street")).otherwise(normalized_text),
        )
    )


def cluster_street_variants(addresses: DataFrame) -> DataFrame:
    """Map each street variant to its household's canonical ``main_street``, the variant that sorts first.

    Two normalized keys share an edge if their ZIP and numbers match and their texts are one edit apart. Each
    connected component is one household, and ``spellings`` is its variant count.
    """
    key_columns = ["zip", "numbers", "text"]
    variants = materialize(normalize_streets(addresses))
    vertices = materialize(
        variants.groupBy(*key_columns)
        .agg(F.min("street").alias("main_street"), F.count("*").alias("spellings"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    candidates = vertices.filter("numbers != ''").selectExpr(
        "id", "numbers || '/' || zip AS block", "text"
    )
    components = connected_components(links_within_one_edit(candidates)).toDF(
        "id", "component"
    )
    linked = materialize(vertices.join(components, "id"))
    clusters = linked.groupBy("component").agg(
        F.min("main_street").alias("main_street"), F.sum("spellings").alias("spellings")
    )
    clustered = join_lookup(
        linked.select(*key_columns, "component"), clusters, ["component"]
    ).drop("component")
    singletons = vertices.join(linked, "id", "anti").drop("id")
    return variants.join(clustered.unionByName(singletons), key_columns).select(
        "zip", "street", "main_street", "spellings"
    )


def household_resolution(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Resolve spelling variants of the same street address, which the reports count as separate households."""
    return cluster_street_variants(
        filter_by_country(read_table(spark, data_dir, "registrations"), home_country)
    )
