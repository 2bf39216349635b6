"""Item-to-item event recommendations, based on what each event's households attended later.

Each event has a list of successor events ranked by weight, and one extra list ranks all events by popularity.
A household's recommendations merge the lists of all its events, weighting recent events most. Households are
never compared pairwise, and a household with n events takes O(n log n) work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.addresses import HOUSEHOLD_COLUMNS, household_events
from turnout.operators.groups import OrderedGroups, apply_group_windows, top_per_key
from turnout.operators.joins import join_lookup
from turnout.operators.tasks import repartition_for_rows
from turnout.settings import HOME_COUNTRY, TASK_ROWS
from turnout.sources.tables import read_table
from turnout.workspace import materialize, run_concurrently

# A household with at least this many events is a regular. Its last event is held out for evaluation.
MIN_REGULAR_EVENTS = 3

# Sentinel source ID for the popularity list, which is weighted like the list of an event _POPULAR_STEPS steps back.
_POPULAR_SOURCE_ID = 0
_POPULAR_STEPS = 16

# A candidate is only a few numeric columns, so this many count as one typical row when sizing partitions.
_CANDIDATES_PER_ROW = 4

# A household's candidates are split into one extra bucket per this many events in its history.
_EVENTS_PER_BUCKET = 1_000


def assign_event_ids(visits: DataFrame) -> DataFrame:
    """Assign each distinct event a sequential event_id starting at 1, ordered by date and name."""

    def add_event_id(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered = groups.with_running_total(groups.arrange(df), "1", "event_id")
        return numbered.select("event", "event_date", "event_id")

    events = materialize(
        visits.selectExpr("event", "event_date", "0 AS everything").distinct()
    )
    return materialize(
        apply_group_windows(
            events, ["everything"], ["event_date", "event"], add_event_id
        )
    )


def build_event_histories(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Return each household's distinct events as household (a four-field struct), event_id, position, is_held_out."""

    def build_history(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered = groups.with_running_total(
            groups.arrange(df.distinct()), "1", "position"
        )
        return groups.with_next(numbered, "event_id", "following").selectExpr(
            f"struct({', '.join(HOUSEHOLD_COLUMNS)}) AS household",
            "event_id",
            "position",
            f"following IS NULL AND position >= {MIN_REGULAR_EVENTS} AS is_held_out",
        )

    visits_with_ids = join_lookup(
        visits, events, ["event", "event_date"], "inner"
    ).select(*HOUSEHOLD_COLUMNS, "event_id")
    return apply_group_windows(
        materialize(visits_with_ids), HOUSEHOLD_COLUMNS, ["event_id"], build_history
    )


def _page(rank: str) -> str:
    """Return SQL for a rank's page number. Lists are joined in growing pages: ranks 1-16, 17-64, 65-144 and so on."""
    return f"int(sqrt(({rank} - 1) / 16))"


def _page_rank_offset(page: str) -> str:
    return f"16L * ({page}) * ({page})"


def rank_successor_events(training: DataFrame) -> DataFrame:
    """Build the ranked successor lists and the popularity list, with columns source, event_id, rank and page.

    An event is a successor of those 1, 2, 4, 8, ... steps before it, back to the start of the household's history.
    Each pair has weight 1 / steps.
    """

    def add_rank(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        ranked = groups.with_running_total(groups.arrange(df), "1", "rank")
        return ranked.selectExpr(
            "source", "event_id", "rank", f"{_page('rank')} AS page"
        )

    successors = (
        training.filter("position > 1")
        .selectExpr("*", "explode(sequence(0, length(bin(position - 1)) - 1)) AS power")
        .selectExpr(
            "household",
            "position - shiftleft(1L, power) AS position",
            "event_id",
            "pow(0.5, power) AS weight",
        )
    )
    join_keys = ["household", "position"]
    pair_count = successors.count()
    pairs = (
        repartition_for_rows(successors, pair_count, join_keys)
        .join(
            repartition_for_rows(
                training.selectExpr(*join_keys, "event_id AS source"),
                pair_count,
                join_keys,
            ),
            join_keys,
        )
        .select("source", "event_id", "weight")
        .union(training.selectExpr(f"{_POPULAR_SOURCE_ID}L", "event_id", "1D"))
    )
    weights = materialize(
        pairs.groupBy("source", "event_id").agg(F.sum("weight").alias("weight"))
    )
    return apply_group_windows(
        weights, ["source"], [F.desc("weight"), "event_id"], add_rank
    )


def generate_candidates(
    attended: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Generate candidate events, with columns household_id, lot (the bucket), event_id and cost.

    Cost is the rank in a list times the steps back to that list's source event; only an event's lowest cost counts.
    The popularity list alone yields ``places`` recommendations by rank ``enough``, so truncating each list at that
    rank or the corresponding cost gives exactly the same result as a full scan. A household's own events have cost 0.
    The output is partitioned by household_id and lot, and a household's candidates for one event share a bucket.
    """
    popular = attended.filter("steps = 1").withColumns(
        {"event_id": F.lit(_POPULAR_SOURCE_ID), "steps": F.lit(_POPULAR_STEPS)}
    )
    page_requests = (
        attended.unionByName(popular)
        .withColumn("enough", F.col("own_events") + places)
        .withColumn(
            "depth", F.expr(f"least(enough, enough * {_POPULAR_STEPS} div steps)")
        )
        .withColumn("page", F.expr(f"explode(sequence(0, {_page('depth')}))"))
        .withColumnRenamed("event_id", "source")
    )
    requested_rows = F.expr(
        f"sum(least(depth, {_page_rank_offset('page + 1')}) - {_page_rank_offset('page')})"
    )
    row_count = (
        page_requests.agg(requested_rows).first()[0] or 0
    ) / _CANDIDATES_PER_ROW

    # Every household reads the popularity list, so salt the join key and replicate hot pages to avoid skew.
    page_keys = ["source", "page"]
    join_keys = ["source", "page", "copy"]
    salt_count = F.ceil(requested_rows / TASK_ROWS.value(attended.sparkSession)).alias(
        "copies"
    )
    hot_pages = materialize(
        page_requests.groupBy(*page_keys).agg(salt_count).filter("copies > 1")
    )
    salted = join_lookup(page_requests, hot_pages, page_keys).withColumn(
        "copy", F.expr("pmod(xxhash64(household_id), nvl(copies, 1))")
    )
    replicated = join_lookup(rankings, hot_pages, page_keys).withColumn(
        "copy", F.expr("explode(sequence(0L, nvl(copies, 1) - 1))")
    )
    entries = (
        repartition_for_rows(salted, row_count, join_keys)
        .join(repartition_for_rows(replicated, row_count, join_keys), join_keys)
        .filter("rank <= depth")
    )

    key_exprs = [
        "household_id",
        f"event_id % (own_events div {_EVENTS_PER_BUCKET} + 1) AS lot",
        "event_id",
    ]
    candidates = entries.selectExpr(*key_exprs, "rank * steps AS cost").union(
        attended.selectExpr(*key_exprs, "0L")
    )
    return repartition_for_rows(candidates, row_count, ["household_id", "lot"])


def recommend_events(visits: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` events for each regular household, excluding those in its training history.

    ``visits`` is the output of ``household_events``.
    """
    events = assign_event_ids(visits)
    histories = materialize(
        build_event_histories(visits, events).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    training = histories.filter("NOT is_held_out").select(
        "household", "event_id", "position"
    )
    regulars = histories.filter("is_held_out").selectExpr(
        "household", "row_no AS household_id", "position - 1 AS own_events"
    )
    event_recency = join_lookup(training, regulars, ["household"], "inner").selectExpr(
        "household_id", "event_id", "own_events", "own_events - position + 1 AS steps"
    )
    attended, rankings = run_concurrently(
        visits.sparkSession,
        lambda: materialize(event_recency),
        lambda: materialize(rank_successor_events(training)),
    )
    eligible = (
        generate_candidates(attended, rankings, places)
        .groupBy("household_id", "lot", "event_id")
        .agg(F.min("cost").alias("cost"))
        .filter("cost > 0")
    )
    top_candidates = top_per_key(
        eligible, ["household_id"], ["cost", F.desc("event_id")], places, "place"
    )
    # Materialize first so the join can detect hot keys: events recommended to very many households.
    recommendations = materialize(
        top_candidates.join(regulars, "household_id").select(
            "household", "place", "event_id"
        )
    )
    enriched = join_lookup(recommendations, events, ["event_id"], "inner")
    return enriched.select("household.*", "place", "event", "event_date")


def event_recommendations(
    spark: SparkSession,
    data_dir: str,
    home_country: str = HOME_COUNTRY,
    places: int = 10,
) -> DataFrame:
    """Recommend events to each regular household based on what similar households registered for later."""
    return recommend_events(
        household_events(read_table(spark, data_dir, "registrations"), home_country),
        places,
    )
