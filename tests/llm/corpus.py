"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, load
from turnout.workspace import create_small_dataframe

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "row_id",
        "words",
        "spans",
        "own",
        "blank",
        "fingerprint",
        "component_id",
        "host",
        "rule",
        "token",
    ),
    *(
        "size",
        "Shard",
        "slot",
        "keys",
        "node",
        "n_words",
        "kept",
        "n_tokens",
        "score",
        "item_id",
        "count",
        "a.b",
    ),
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fo",
        "gü",
        "ha",
        "is",
        "jo",
        "ka",
        "lu",
        "mi",
        "no",
        "pra",
        "st",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "É É \x1c\x00 漢字 🙂 two\n\ntwo\ntwo"),
    (6, generate_text(6, 30_000)),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(7, 60)),
    (9, generate_text(90, 60)),
    (9, generate_text(91, 60) + " " + generate_text(7, 30)),
    (None, generate_text(7, 60)),
    (None, generate_text(10, 40)),
    (None, None),
    (-(2**63), "x" * 5_000),
    (2**63 - 1, "x" * 70_000),
]


def documents(spark: SparkSession, rows: Rows, clashing: bool = False) -> DataFrame:
    rows_with_metadata = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    docs = create_small_dataframe(
        spark,
        rows_with_metadata,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return add_conflicting_columns(docs) if clashing else docs


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def load_sample_documents(sample_dir: str) -> Rows:
    return [(row["doc_id"], row["text"]) for row in load(sample_dir, "documents")]


def assert_columns_match_sql(
    result_df: DataFrame, sql: str, **tables: DataFrame
) -> None:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = pa.table(connection.sql(sql))
    assert_same_rows(result_df.select(*expected.column_names), expected)
