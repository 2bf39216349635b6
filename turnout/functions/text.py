"""String functions for cleaning and concatenating user-entered address fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName, as_column
from turnout.settings import MISSING_TEXT

# The characters with Unicode's White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Street types and their standard abbreviations.
STREET_TYPES = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "drive": "dr",
    "lane": "ln",
    "court": "ct",
}


def trim_space(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` strips only ASCII spaces.

    Nearly all values start and end with a printable ASCII byte. This fast-path check costs a sixth of a trim.
    """
    is_trimmed = F.expr(
        f"{column} BETWEEN '!' AND '~' AND substring(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    )
    return F.when(is_trimmed, F.col(column)).otherwise(
        F.btrim(column, F.lit(WHITE_SPACE))
    )


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def tidy(column: str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return null_if_empty(trim_space(column))


def zip5(code: ColumnOrName) -> Column:
    """Return the first five characters of a ZIP code, without padding or validation."""
    return F.substring(code, 1, 5)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise at Unicode word boundaries: NORTH-FORK becomes North-Fork and O'HOLE becomes O'hole."""
    return F.collate(F.initcap(F.collate(text, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )


def join_text(separator: str, *columns: ColumnOrName) -> Column:
    """Concatenate values of any type as strings. Nulls are rendered as NA rather than skipped or propagated."""
    placeholder = F.lit(MISSING_TEXT)
    return F.concat_ws(
        separator,
        *[
            F.coalesce(as_column(column).cast("string"), placeholder)
            for column in columns
        ],
    )


def remove_first(text: ColumnOrName, pattern: str) -> Column:
    """Remove only the first match of a regular expression."""
    return F.array_join(F.split(text, pattern, 2), "")


def address_line() -> Column:
    """Build the single-line address used as the lookup key for stored geocoder responses."""
    return remove_first(join_text(", ", "street", "city", "state", "zip"), "#")


def tokenize_street(column: str) -> Column:
    """Split a street into lowercase tokens of ASCII letters, abbreviating street types."""
    tokens_sql = f"array_remove(split(lower(regexp_replace({column}, '[^A-Za-z]+', ' ')), ' '), '')"
    when_clauses = " ".join(
        f"WHEN '{word}' THEN '{abbreviation}'"
        for word, abbreviation in STREET_TYPES.items()
    )
    return F.expr(
        f"transform({tokens_sql}, word -> CASE word {when_clauses} ELSE word END)"
    )


def county_id() -> Column:
    """Concatenate the state and county codes. Rows without a county get NANA."""
    return join_text("", "state_code", "county_code")
