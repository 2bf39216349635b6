"""Splits CSV files of any size into records, using many tasks per file even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field, so it scans its block speculatively for
both initial quote states: state 0 starts outside quotes, and state 1 inside. A prefix scan over one row per block
then resolves the actual initial state and the number of records that precede the block. Only the lines of
multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.joins import join_lookup
from turnout.sources.tables import FILE_METADATA_COLUMNS, InputError
from turnout.workspace import materialize, spread

# A field is either fully quoted, or extends to the next comma or line ending.
FIELD_PATTERN = r'(?> *+"(?:[^"]++|"")*+" *+(?![^,\r\n])|[^,\r\n]*+)'

# A larger record is assumed to come from an unbalanced quote, and is not assembled into a single value.
MAX_RECORD_BYTES = 256 * 1024**2

_UNCLOSED_FIELD_PATTERN = r' *+"(?:[^"]++|"")*+\z'
_ENDS_INSIDE_QUOTES = (
    rf"\A(?:(?!{_UNCLOSED_FIELD_PATTERN}){FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}"
)

# Per initial state: the records started in the block so far, and whether the line starts and ends inside quotes.
_QUOTE_STATE_COLUMNS = {"begun": "long", "goes_on": "boolean", "is_open": "boolean"}


def split_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the files at ``path`` (metadata and ``header``) and their records (with file_id and 1-based record_no).

    Lines end with LF or CRLF, and empty lines are skipped. Raises ``InputError`` if a quote is never closed or a
    record exceeds ``max_record_bytes``, since the rest of the file cannot be parsed reliably.
    """
    lines = materialize(_read_lines_with_quote_state(spark, path))
    blocks = materialize(_resolve_block_states(lines))
    files = (
        spark.read.format("binaryFile").load(path).selectExpr(*FILE_METADATA_COLUMNS)
    )

    multiline_groups = (
        _assign_record_numbers(lines, blocks)
        .filter("is_piece")
        .groupBy("file_id", "record_no")
    )
    flagged_df = multiline_groups.agg(
        F.expr(
            f"every(is_open) OR sum(octet_length(line)) > {max_record_bytes} AS is_unsound"
        )
    )
    if malformed := flagged_df.filter("is_unsound").join(files, "file_id").first():
        raise InputError(
            f"Unusable input: a quote stays open in record {malformed.record_no} of {malformed.arrival.path}."
        )

    headers = _assemble_records(
        lines.filter("begun0 <= 1 OR begun1 <= 1"), blocks
    ).filter("record_no = 0")
    files_with_headers = files.join(
        headers.selectExpr("file_id", "record AS header"), "file_id"
    )
    return files_with_headers, _assemble_records(spread(lines), blocks).filter(
        "record_no > 0"
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file_id, block, index in the block, and quote state columns for both initial states."""
    has_quote = F.col("value").contains('"')
    lines = spark.read.text(path, lineSep="\n").select(
        F.expr(FILE_METADATA_COLUMNS[0]),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        (~F.col("value").isin("", "\r")).alias("is_filled"),
        (has_quote & F.col("value").rlike(_ENDS_INSIDE_QUOTES)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), "value").rlike(_ENDS_INSIDE_QUOTES)).alias(
            "stays_open"
        ),
    )
    state_schema = ", ".join(
        f"{name}{state} {dtype}"
        for name, dtype in _QUOTE_STATE_COLUMNS.items()
        for state in (0, 1)
    )
    return lines.mapInArrow(
        _scan_blocks,
        f"file_id long, block long, line string, serial long, {state_schema}",
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track the quote state through each block, for both initial states.

    A line preserves the state, toggles it, or resets it to a fixed value. The state after any line is therefore
    the value at the last reset, XORed with the toggles since.
    """
    current_block = None
    for batch in filter(len, batches):
        block_keys = np.column_stack([batch["file_id"], batch["block"]])
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero((block_keys[1:] != block_keys[:-1]).any(axis=1)) + 1,
                len(batch),
            ]
        ):
            if tuple(block_keys[start]) != current_block:
                current_block = tuple(block_keys[start])
                line_offset = 0
                record_counts, ends_in_quotes = np.zeros((2, 1), int), np.array(
                    [[False], [True]]
                )
            lines, indices = batch[start:end], np.arange(end - start)
            is_non_empty, opens, stays_open = (
                np.asarray(lines[name]) for name in ("is_filled", "opens", "stays_open")
            )
            toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
            last_reset = np.maximum.accumulate(
                np.where(opens == stays_open, indices, -1)
            )
            prev_state = ends_in_quotes[:, -1:]
            ends_in_quotes = (
                np.where(
                    last_reset < 0, prev_state, (opens ^ toggle_parity)[last_reset]
                )
                ^ toggle_parity
            )
            starts_in_quotes = np.hstack([prev_state, ends_in_quotes[:, :-1]])
            record_counts = record_counts[:, -1:] + np.cumsum(
                is_non_empty & ~starts_in_quotes, axis=1
            )
            state_columns = {
                f"{name}{state}": values[state]
                for name, values in zip(
                    _QUOTE_STATE_COLUMNS,
                    (record_counts, starts_in_quotes, ends_in_quotes),
                )
                for state in (0, 1)
            }
            passthrough_columns = {
                name: lines[name] for name in ("file_id", "block", "line")
            }
            yield pa.record_batch(
                passthrough_columns | {"serial": line_offset + indices} | state_columns
            )
            line_offset += len(lines)


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Prefix-scan each file's blocks for their initial state (``starts_inside``) and record offset (``earlier``)."""
    final_states = [
        F.max_by(name, "serial").alias(name)
        for name in ("begun0", "begun1", "is_open0", "is_open1")
    ]
    over_clause = "OVER (PARTITION BY file_id ORDER BY block)"
    record_count = "IF(starts_inside, begun1, begun0)"
    last_reset_state = f"last(IF(is_open0 = is_open1, int(is_open0) + flips, NULL), true) {over_clause}"
    return (
        lines.groupBy("file_id", "block")
        .agg(*final_states)
        .selectExpr("*", f"count_if(is_open0 AND NOT is_open1) {over_clause} AS flips")
        .selectExpr("*", f"(nvl({last_reset_state}, 0) + flips) % 2 = 1 AS ends_inside")
        .selectExpr("*", f"lag(ends_inside, 1, false) {over_clause} AS starts_inside")
        .selectExpr(
            "file_id",
            "block",
            "starts_inside",
            f"sum({record_count}) {over_clause} - {record_count} AS earlier",
        )
    )


def _assign_record_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each line's record_no (0 for the header) and ``is_piece``, which flags lines of multiline records."""
    state_columns = {
        name: F.expr(f"IF(starts_inside, {name}1, {name}0)")
        for name in _QUOTE_STATE_COLUMNS
    }
    record_columns = {
        "record_no": F.expr("earlier + begun - 1"),
        "is_piece": F.expr("goes_on OR is_open"),
    }
    return (
        join_lookup(lines, blocks, ["file_id", "block"], "inner")
        .withColumns(state_columns)
        .withColumns(record_columns)
    )


def _assemble_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    numbered_df = _assign_record_numbers(lines, blocks)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "line")))[
        "line"
    ]
    multiline_df = (
        numbered_df.filter("is_piece")
        .groupBy("file_id", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("record"))
    )
    single_line_df = numbered_df.filter(
        ~F.col("is_piece") & ~F.col("line").isin("", "\r")
    )
    return single_line_df.selectExpr(
        "file_id", "record_no", "line AS record"
    ).unionByName(multiline_df)
