"""Text-to-type conversions used by the cleaning jobs.

Every landed leaf arrives as text. These column expressions turn it into the
silver types without ever failing a job: a value that cannot be read becomes
NULL and its row stays. All of them are built-in Spark expressions, so they run
inside whole-stage code generation and honour no session-dependent casting rule
(they behave the same with ANSI mode on or off).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time, optional 1-9 digit fraction, then 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Spark datetime pattern for the same shape; the strict resolver rejects impossible dates.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# A plain decimal number with optional sign, fraction and exponent; outer blanks allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Words accepted for a boolean flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset to the instant it names; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def parse_number(c: Column | str) -> Column:
    """Decimal text to double; NULL for anything that is not a plain number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Decimal text truncated toward zero to a 32-bit int; NULL if not numeric or out of range."""
    d = parse_number(c)
    # Casting a double to int truncates toward zero; the bounds keep the truncated value in range.
    return F.when((d > INT_MIN - 1) & (d < INT_MAX + 1), d.try_cast("int"))


def parse_flag(c: Column | str) -> Column:
    """Boolean words (true/t/yes/y/1 and false/f/no/n/0, any case, outer blanks) to boolean."""
    word = F.lower(F.trim(_col(c)))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def fails_conversion(raw: Column | str, converted: Column) -> Column:
    """True when a present raw value does not survive its conversion."""
    return _col(raw).isNotNull() & converted.isNull()
