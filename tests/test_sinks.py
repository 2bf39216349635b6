"""Tests for versioned outputs, table sinks and CSV files."""

import csv
import random
from datetime import date
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_published_files,
    count_scanned_rows,
    collect_tuples,
)
from turnout.files import Folder
from turnout.operators.joins import semi_join_on_id
from turnout.sinks.editions import Output
from turnout.sinks.tables import (
    MAX_PARTS,
    KeyedTable,
    SortedTable,
    Table,
    TallyTable,
    open_table,
    publish_with_quarantine,
    publish_table,
)
from turnout.sinks.text_files import read_csv, write_csv
from turnout.workspace import create_small_dataframe

PAIR_SCHEMA = "key string, n bigint"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(3), {"made_from": "first"})
    with pytest.raises(Exception, match="half-way"):
        table.replace(
            spark.range(99).selectExpr("IF(id = 98, raise_error('half-way'), id) AS id")
        )
    reopened = Table(spark, tmp_path, "id bigint")
    assert reopened.states({"made_from": "first"})
    assert_same_rows(reopened.read(), [(0,), (1,), (2,)])


def test_rejects_second_concurrent_writer(spark, tmp_path):
    first = Output(spark, tmp_path)
    second = Output(spark, tmp_path)
    first.publish([], {"writer": 1})
    with pytest.raises(FileExistsError):
        second.publish([], {"writer": 2})
    assert Output(spark, tmp_path).facts == {"writer": 1}


def test_spark_reader_sees_only_current_version_and_no_files_are_deleted(
    spark, tmp_path
):
    for num_rows in (5, 2):
        write_csv(spark.range(num_rows), Output(spark, tmp_path))
        assert spark.read.csv(f"{tmp_path}/current", header=True).count() == num_rows
        assert (
            spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
            == num_rows
        )
    (tmp_path / "notes.txt").write_text("someone else's file")
    write_csv(spark.range(1), Output(spark, tmp_path))
    assert [
        spark.read.csv(path, header=True).count()
        for path in Output(spark, tmp_path).superseded()
    ] == [5, 2]
    assert (tmp_path / "notes.txt").exists()


def test_does_not_overwrite_unmanaged_current_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="someone else"):
        Table(spark, tmp_path, "id bigint").replace(spark.range(1))


@pytest.mark.parametrize("renames", [0, 1])
def test_recovers_from_crash_during_directory_swap(spark, tmp_path, renames):
    Table(spark, tmp_path, "id bigint").replace(spark.range(1))
    original_rename = Folder.rename
    allowed_renames = iter(range(renames))

    def rename_or_crash(folder: Folder, *names: str) -> None:
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_rename(folder, *names)

    with patch.object(Folder, "rename", rename_or_crash), pytest.raises(SimulatedCrash):
        Table(spark, tmp_path, "id bigint").replace(spark.range(2), {"run": 2})
    table = Table(spark, tmp_path, "id bigint")
    assert table.read().count() == 2 and not table.states({"run": 2})
    table.replace(table.read().union(spark.range(1)))
    assert [
        spark.read.parquet(path).count()
        for path in [*table.superseded(), f"{tmp_path}/current"]
    ] == [1, 2, 3]


def test_selective_id_lookup_prunes_sorted_table_scan(spark, tmp_path):
    table = SortedTable(spark, tmp_path, "id bigint", ["id"])
    table.upsert(spark.range(10**6).selectExpr("id * 7919 % 1000000 AS id"))
    ids_df = create_small_dataframe(
        spark, [(3,), (3,), (None,), (999_990,), (10**7,)], "id bigint"
    )
    matched_df = semi_join_on_id(table.read(), ids_df, "id")
    assert max(count_scanned_rows(matched_df)) <= 50_000
    assert_same_rows(matched_df, [(3,), (999_990,)])
    assert (
        semi_join_on_id(table.read(), spark.range(0, 10**6, 500), "id").count() == 2000
    )


def test_small_upserts_keep_latest_values_without_rewriting_base_part(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["key"])
    expected = {f"key {number}": number for number in range(20_000)}
    table.upsert(create_small_dataframe(spark, list(expected.items()), PAIR_SCHEMA))
    (base_part,) = table.parts
    for step in range(MAX_PARTS + 2):
        changes = {None: step, f"key {step % 3}": -step, f"once {step}": None}
        table.upsert(create_small_dataframe(spark, list(changes.items()), PAIR_SCHEMA))
        expected |= changes
        if step in (0, 4, MAX_PARTS + 1):
            assert dict(collect_tuples(open_table(spark, tmp_path))) == expected
    assert table.parts[0] == base_part and len(table.parts) < MAX_PARTS
    assert table.read().count() == len(expected)


def test_tally_table_drops_keys_with_zero_count(spark, tmp_path):
    table = TallyTable(spark, tmp_path, PAIR_SCHEMA, ["key"])
    for step in range(MAX_PARTS + 2):
        table.upsert(
            create_small_dataframe(
                spark, [("comes and goes", (-1) ** step), (None, 1)], PAIR_SCHEMA
            ),
            {"step": step},
        )
    assert_same_rows(table.read(), [(None, MAX_PARTS + 2)])
    assert_same_rows(spark.read.parquet(table.paths()[0]), [(None, MAX_PARTS)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "0",
        "é",
        "\U0001f3fa",
        "'",
        "\x00",
    ]
    texts = ["", "NA", "00501", None] + [
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)
    ]
    rows = [(text, row_id, date(2020, 4, 2), text) for row_id, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, "first string, id int, day date, last string"
    )
    output = Output(spark, tmp_path)
    write_csv(df, output)

    expected_with_nulls = [
        tuple(None if value in ("", "NA") else value for value in row) for row in rows
    ]
    assert (
        collect_tuples(read_csv(output, df.schema).orderBy("id")) == expected_with_nulls
    )
    stdlib_rows = [
        row
        for file in list_published_files(spark, tmp_path)
        for row in csv.DictReader(file.open(newline=""))
    ]
    assert_same_rows(
        stdlib_rows,
        [["NA" if value is None else str(value) for value in row] for row in rows],
    )


def test_table_supports_special_column_names(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 'x' AS `two words`, named_struct('c-d', 2) AS `tick``ed`, 3 AS `null`"
    )
    publish_table(df, str(tmp_path), "odd")
    stored_df = open_table(spark, f"{tmp_path}/odd")
    assert stored_df.dtypes == df.dtypes and stored_df.collect() == df.collect()


def test_publish_with_quarantine_writes_without_buffering_partition(spark, tmp_path):
    def generate_large_rows(_):
        for index in range(64):
            file_count = len(list(tmp_path.rglob("*.parquet")))
            yield pa.RecordBatch.from_pylist(
                [{"place": index, "files_begun": file_count, "text": "x" * 2**20}]
            )

    original_conf = spark.conf.getAll
    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_large_rows, "place bigint, files_begun bigint, text string"
    )
    table = publish_with_quarantine(
        df.selectExpr("*", "IF(place % 2 = 0, struct(place), NULL) AS rejection"),
        tmp_path,
        "t",
    )
    assert_same_rows(
        table.read().select("place"), [(index,) for index in range(1, 64, 2)]
    )
    assert_same_rows(table.quarantine(), [(index,) for index in range(0, 64, 2)])
    assert_same_rows(table.read().filter("place = 63").select("files_begun"), [(2,)])
    assert spark.conf.getAll == original_conf
