"""Parsing of the raw point text and calendar keys.

The API writes dates day first (``dd/MM/yyyy``) and values as dot-decimal text. Anything else is
dirt and parses to null rather than failing the job, whatever the session's ANSI setting is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A point date is exactly two-digit day, two-digit month and four-digit year, nothing around it. The
# calendar has no year 0000.
DATE_TEXT_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
DATE_TEXT_FORMAT = "dd/MM/yyyy"

# A point value is dot-decimal or exponent notation, or the words NaN and Infinity, optionally
# surrounded by white space. Spark's own cast also takes forms such as 1.5d, 0x1p3 or inf, which
# are not valid values here, hence the pattern in front of the cast.
VALUE_TEXT_PATTERN = (
    r"^\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_obs_date(text) -> Column:
    """``dd/MM/yyyy`` text to a date; null unless it is a real calendar date in that exact form.

    The date is put together in ISO order and cast, which takes a fraction of the time of a format.
    """
    c = _col(text)
    iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(DATE_TEXT_PATTERN), iso.try_cast("date"))


def parse_value(text) -> Column:
    """Value text to a double; null for commas, words, empty text and other dirt."""
    c = _col(text)
    return F.when(c.rlike(VALUE_TEXT_PATTERN), F.trim(c).try_cast("double"))


def is_finite(value) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    c = _col(value)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def month_key(obs_date) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(obs_date), "yyyy-MM")


def quarter_key(obs_date) -> Column:
    """Calendar quarter of a date as ``yyyy-Qn`` text."""
    d = _col(obs_date)
    return F.format_string("%04d-Q%d", F.year(d), F.quarter(d))


def month_index(month) -> Column:
    """``yyyy-MM`` text to a running month number (12 * year + month), for calendar arithmetic."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def month_from_index(index) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index) - 1
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))
