"""Test block-based CSV reading and full releases of the lookup tables. All files are synthetic."""

import csv
import io
import random

import pytest

from tests.small_world import box
from tests.support import assert_same_rows, collect_tuples, write_tables, written_frames
from turnout.plans.households import households_by_city
from turnout.plans.releases import crosswalk_release_impact, zip_release_impact
from turnout.sinks.tables import open_quarantine
from turnout.sources.csv_blocks import split_records
from turnout.sources.lookup_files import read_csv_records
from turnout.sources.tables import InputError, Inputs
from turnout.workspace import session_options


def random_csv(seed: int, headers: list[str], line_terminator: str) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = ["a", "é", ",", '"', '""', "\n", "\r\n", "\n\n", '",\n"', "1,2,3\n"]
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(headers)
    for i in range(500):
        writer.writerow(
            [
                "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 6])))
                for _ in headers
            ]
        )
        buffer.write(line_terminator * (i % 7 == 0))
    writer.writerow(["a field that fills\nseveral blocks\n" * 200] * len(headers))
    writer.writerow(["the end"] * len(headers))
    return buffer.getvalue()


def test_parallel_csv_read_matches_sequential_reader(spark, tmp_path):
    csv_texts = [
        random_csv(1, ["A", "B", "two\nlines", "C"], "\n"),
        random_csv(2, ["C", "A"], "\r\n").removesuffix("\r\n"),
    ]
    for i, text in enumerate(csv_texts):
        (tmp_path / f"{i}.csv").write_bytes(f"\n{text}".encode())
    (tmp_path / "empty.csv").write_text("")
    expected = [
        (f"{i}.csv", record_no, *(record.get(name) or None for name in "ABC"))
        for i, text in enumerate(csv_texts)
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), 1
        )
    ]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_options(spark, small_partition_conf), written_frames() as written_dfs:
        records = read_csv_records(spark, str(tmp_path), {"A": "a", "B": "b", "C": "c"})
    actual = records.selectExpr(
        "substring_index(arrival.path, '/', -1)", "record_no", "a", "b", "c"
    )
    assert_same_rows(actual, expected)
    assert (
        min(
            count
            for _, count in written_dfs[1].groupBy("starts_inside").count().collect()
        )
        > 5
    )


@pytest.mark.parametrize(
    "text", ['A,B\n1,2\n3,"cut\noff', 'A,B\n1,2\n3,"stray\n' + "4,5\n" * 50 + '6,7"\n']
)
def test_unterminated_quote_raises_input_error(spark, tmp_path, text):
    (tmp_path / "damaged.csv").write_text(text)
    with pytest.raises(InputError, match="record 2 of .*damaged.csv"):
        split_records(spark, str(tmp_path), max_record_bytes=100)


def test_zip_release_replaces_lookup_and_reports_affected_households(
    spark, world_dir, tmp_path
):
    existing_rows = [
        ("00501", "OLD", "CO", 0.5, 0.5),
        ("00502", "KEPT", None, 0.5, 1.0),
        ("00999", "GONE", "CO", 0.5, 1.5),
    ]
    shapes = [("01", "001", [[box(0, 0, 1, 1)]]), ("01", "003", [[box(1, 0, 2, 1)]])]
    data_dir = write_tables(
        tmp_path / "in", zip_lookup=existing_rows, county_shapes=shapes
    )
    (tmp_path / "in" / "zip_lookup_release.csv").write_text(
        'Notes,Long,Lat,Zipcode,State,City\n"first\n9,9,00777,CO,X",0.5,0.5,00501,CO,OLD\n,1,1,NA,CO,LOST\n\n'
        ",1.0,5e-1,00502,NA, KEPT \n,1.5,0.5,00501,CO,NEW\n,unknown,0.5,00888,CO,FAR"
    )
    inputs = Inputs(data_dir, registrations=f"{world_dir}/registrations.parquet")
    impact = zip_release_impact(spark, inputs, tmp_path)
    expected = [
        ("00501", 4, "changed", "01001", "01003"),
        ("00502", 3, "same", "01001,01003", "01001,01003"),
        ("00888", 5, "added", "", ""),
        ("00999", None, "removed", "01003", ""),
    ]
    assert_same_rows(impact.drop("households"), expected)
    assert {("00501", 2), ("00888", 0)} <= set(
        collect_tuples(impact.select("zip", "households"))
    )
    rejected = open_quarantine(spark, f"{tmp_path}/zip_lookup_release")
    assert collect_tuples(rejected.select("record_no", "zip_city", "reason")) == [
        (2, "LOST", "no_zip")
    ]
    city_counts = households_by_city(
        spark, Inputs(world_dir, zip_lookup=tmp_path / "released_zip_lookup")
    )
    assert ("New", "CO", 2) in collect_tuples(city_counts)


def test_crosswalk_release_preserves_raw_string_values(spark, world_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, zip_county=[("00777", "01", "001", "7"), ("00777", "01", "003", None)]
    )
    inputs = Inputs(data_dir, registrations=f"{world_dir}/registrations.parquet")
    with pytest.raises(InputError, match="zip_county_release.csv is missing"):
        crosswalk_release_impact(spark, inputs)
    (tmp_path / "new.csv").write_text(
        "POPPT,COUNTY,STATE,ZCTA5\n007,001,01,00777\n5,,01,00777\nNA,005,01,00777\n"
    )
    expected = [
        ("00777", "01", "001", 1, "changed", "7", "007", 0),
        ("00777", "01", "003", None, "removed", None, None, 0),
        ("00777", "01", "005", 3, "added", None, None, 0),
    ]
    assert_same_rows(
        crosswalk_release_impact(spark, inputs, release_file=f"{tmp_path}/new.csv"),
        expected,
    )
