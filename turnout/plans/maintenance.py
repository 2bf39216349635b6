"""Persisted tables that are updated incrementally as new registration versions arrive.

Each stored row retains its version-ordering columns. A merge takes the maximum over those columns, so it is
idempotent and independent of delivery order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.addresses import ADDRESS_COLUMNS, EVENT_COLUMNS
from turnout.operators.groups import OrderedGroups, latest_per_key, apply_group_windows
from turnout.operators.joins import semi_join_on_id
from turnout.operators.skew import hot_key_condition
from turnout.plans.ingest import load_responses
from turnout.sinks.editions import Metadata
from turnout.sinks.tables import KeyedTable, SortedTable, Table
from turnout.sources.feed import RECORD_COLUMNS, read_responses, screen_responses
from turnout.sources.tables import (
    SCHEMAS,
    list_files,
    find_table,
    is_published,
    read_table,
)
from turnout.workspace import materialize, resolve_output_path

CONTENT_COLUMNS = (*EVENT_COLUMNS, "participants", *ADDRESS_COLUMNS)

# The highest values take precedence. Batch-loaded rows have no response_id, so feed rows win ties.
VERSION_ORDER_COLUMNS = ("changed_at", "fetched_at", "response_id", "record_no")


def current_registrations(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest version of each registration and its source position in the feed."""
    schema = (
        f"{SCHEMAS['registrations']}, response_id bigint, record_no int, action string"
    )
    return SortedTable(spark, path, schema, ["registration_id"])


def reject_unversioned(validated: DataFrame) -> DataFrame:
    """Add a rejection to otherwise valid feed records that lack the merge key or change timestamp."""
    rejection = f"""struct(
        response_id,
        fetched_at,
        IF(registration_id IS NULL, 'no_registration_id', 'no_changed_at') AS reason,
        to_json(struct(record_no, {", ".join(RECORD_COLUMNS)})) AS body
    )"""
    is_unversioned = (
        "rejection IS NULL AND (registration_id IS NULL OR changed_at IS NULL)"
    )
    return validated.withColumn(
        "rejection", F.expr(f"IF({is_unversioned}, {rejection}, rejection)")
    )


def merge_new_files(
    table: KeyedTable, data_dir: str, merge_fn: Callable[[KeyedTable, DataFrame], None]
) -> None:
    """Merge the input registrations into ``table``, starting from the oldest unprocessed file, if any.

    Files are marked as loaded after the merge. A failure in between is safe, because the merge is idempotent.
    """
    spark = table.spark
    registrations = read_table(spark, data_dir, "registrations")
    location = find_table(spark, data_dir, "registrations")
    if is_published(location):
        merge_fn(table, registrations)
        return
    files = list_files(spark, [location.path])
    loaded_files = Table(spark, f"{table.folder.path}/_loaded_files", files.schema)
    new_files = files.join(loaded_files.read(), files.columns, "anti")
    (min_mtime,) = new_files.agg(F.min(F.unix_micros("modificationTime"))).first()
    if min_mtime is not None:
        merge_fn(
            table,
            registrations.filter(
                f"_metadata.file_modification_time >= timestamp_micros({min_mtime}L)"
            ),
        )
        loaded_files.append(new_files)


def merge_versions(
    table: KeyedTable, arrivals: DataFrame, facts: Metadata | None = None
) -> None:
    """Upsert only the registrations whose latest version or action is changed by ``arrivals``.

    Incoming rows without a response_id are batch-loaded. An id with no such rows counts as inserted by the feed.
    """
    versions = arrivals.to(table.schema)
    if table.edition:
        versions = versions.unionByName(
            semi_join_on_id(table.read(), arrivals, "registration_id")
        )
    # Share one shuffle between the merge and the table's sort, unless a hot key needs partial aggregation first.
    if hot_key_condition(arrivals, ["registration_id"]) is None:
        versions = versions.repartitionByRange("registration_id")
    # Only stored rows have an action, so they take precedence over incoming duplicates.
    latest = F.max_by(
        F.struct(*versions.drop("registration_id").columns),
        F.struct(*VERSION_ORDER_COLUMNS, "action"),
    )
    was_loaded = F.expr("bool_or(response_id IS NULL OR action <=> 'updated')")
    action = (
        F.when(~was_loaded, "inserted")
        .when(F.isnull(latest["response_id"]), "kept")
        .otherwise("updated")
    )
    merged = versions.groupBy("registration_id").agg(
        latest.alias("winner"), action.alias("outcome")
    )
    changed = merged.filter("winner.action IS DISTINCT FROM outcome").select(
        "registration_id", "winner.*", "outcome"
    )
    table.upsert(changed.withColumn("action", F.col("outcome")), facts or table.facts)


def merge_feed(
    data_dir: str, responses: DataFrame, output_dir: str | None
) -> KeyedTable:
    """Bring ``current_registrations`` up to date with the input's loaded registrations and the ``responses``.

    Only new files are read, and only new responses parsed. Those are added to ``registration_updates``, whose
    quarantine thus keeps all that was ever rejected, and the loads that the table lacks are merged from there.
    """
    spark = responses.sparkSession
    table = current_registrations(
        spark, resolve_output_path(spark, output_dir, "current_registrations")
    )
    merge_new_files(table, data_dir, merge_versions)
    path = resolve_output_path(spark, output_dir, "registration_updates")
    updates = load_responses(
        responses, path, lambda batch: reject_unversioned(screen_responses(batch))
    )
    merge_versions(
        table,
        updates.read().filter(F.col("load_no") > table.facts.get("load_no", 0)),
        updates.facts,
    )
    return table


def registrations_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert newly landed feed records into a table that holds the current version of every registration."""
    table = merge_feed(data_dir, read_responses(spark, data_dir, folder), output_dir)
    return table.read().drop("response_id", "record_no")


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the full record history of every registration.

    Records with unchanged content have no version number. They are retained because a late-arriving earlier
    record can turn them into changes.
    """
    schema = f"{SCHEMAS['registrations']}, version int, valid_to timestamp_ntz"
    return SortedTable(spark, path, schema, ["registration_id", "changed_at"])


def assign_version_numbers(records: DataFrame) -> DataFrame:
    """Build ``history_table`` rows from ``records``, which must include all rows of each registration it contains."""
    content_struct = f"struct({', '.join(CONTENT_COLUMNS)})"

    def add_version_columns(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        rows = groups.arrange(
            latest_per_key(df, ["registration_id", "changed_at"], ["fetched_at"])
        )
        rows = groups.with_previous(rows, content_struct, "before")
        rows = rows.withColumn(
            "is_change", F.expr(f"{content_struct} IS DISTINCT FROM before")
        ).drop("before")
        rows = groups.with_running_total(rows, "int(is_change)", "changes")
        rows = groups.with_next(rows, "IF(is_change, changed_at, NULL)", "valid_to")
        return rows.selectExpr(
            *records.columns, "IF(is_change, int(changes), NULL) AS version", "valid_to"
        )

    return apply_group_windows(
        records, ["registration_id"], ["changed_at"], add_version_columns
    )


def merge_history(table: KeyedTable, registrations: DataFrame) -> None:
    """Merge rows, including late-arriving ones, into the history. Only affected registrations are rewritten."""
    if table.edition:
        stored = materialize(
            semi_join_on_id(
                table.read().select(*registrations.columns),
                registrations,
                "registration_id",
            )
        )
        already_merged = F.expr(
            "new.registration_id = old.registration_id AND new.changed_at = old.changed_at "
            "AND new.fetched_at <= old.fetched_at"
        )
        new_rows = materialize(
            registrations.alias("new").join(stored.alias("old"), already_merged, "anti")
        )
        registrations = materialize(
            semi_join_on_id(stored, new_rows, "registration_id").unionByName(new_rows)
        )
    table.upsert(assign_version_numbers(registrations))


def read_history(table: KeyedTable) -> DataFrame:
    """Return each version, valid from its change time until the next version's. ``valid_to`` is null if current."""
    versions = table.read().filter("version IS NOT NULL")
    return versions.selectExpr(
        "registration_id",
        "version",
        "changed_at AS valid_from",
        "valid_to",
        *CONTENT_COLUMNS,
    )


def registration_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of registrations, so that past reports can be reproduced.

    A rerun reads only the files from the oldest unprocessed one onward, and only the history of the ids in them.
    """
    table = history_table(
        spark, resolve_output_path(spark, output_dir, "registration_history")
    )
    merge_new_files(table, data_dir, merge_history)
    return read_history(table)
