"""Parsing and normalisation of raw text fields.

Every function returns a Column built from Spark built-ins, so the work stays in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Booking times: ISO date, a space, a 24-hour time, and up to six fraction digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Plain decimal or scientific numbers: optional sign, digits with an optional
# point and fraction (or a point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Leading and trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+\z"

# Runs of letters, and runs of anything else.
LETTER_RUN_PATTERN = r"(\p{L}+|\P{L}+)"

# Words of ASCII letters separated by single spaces.
SIMPLE_WORDS_PATTERN = r"^[A-Za-z]+( [A-Za-z]+)*\z"

# Text that spreadsheet exports use for a missing value.
MISSING_TOKENS = ["NA", "N/A", "null", "NaN", "None"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """Empty text becomes null; everything else is kept as written."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def missing_token_to_null(c: str | Column) -> Column:
    """Empty text and the usual missing-value tokens become null."""
    c = _col(c)
    return F.when((c != F.lit("")) & ~c.isin(*MISSING_TOKENS), c)


def parse_timestamp(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` into a zone-less timestamp.

    Any other shape, and any date or time that does not exist, gives null.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_number(c: str | Column) -> Column:
    """Parse a plain decimal or scientific number into a double, else null.

    ``NA``, ``abc``, ``NaN``, ``inf``, thousands separators and surrounding
    spaces all give null.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def strip_space(c: str | Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def normalize_type(c: str | Column) -> Column:
    """Trim a transaction type and title-case each run of letters.

    ``' debit '`` gives ``Debit``, ``direct-debit`` gives ``Direct-Debit`` and
    ``débit`` gives ``Débit``. Text that is empty after trimming becomes null.
    """
    stripped = strip_space(c)
    pieces = F.regexp_extract_all(stripped, F.lit(LETTER_RUN_PATTERN), 1)
    titled = F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )
    # Letters and single spaces only: initcap gives the same result, cheaply.
    simple = stripped.rlike(SIMPLE_WORDS_PATTERN)
    return F.when(stripped == F.lit(""), F.lit(None)).when(simple, F.initcap(stripped)).otherwise(titled)


def normalize_header_name(c: str | Column) -> Column:
    """Header normalisation: trim, lower-case, and turn each space into ``_``."""
    return F.replace(F.lower(strip_space(c)), F.lit(" "), F.lit("_"))
