"""Local wall-clock text plus a fixed station offset -> UTC instants.

Stations keep a fixed offset all year (no daylight saving), so a local time
is parsed by appending the offset and reading it with an ``XXX`` zone field.
All parsing uses ``try_to_timestamp``: bad text gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime patterns of the local-time dialects.
LOGGER_PATTERN = "yyyy-MM-dd H:mm[:ss]"          # 2024-01-01 7:05 or 2024-01-01 17:05:09
PORTAL_PATTERN = "MM/dd/yyyy HH:mm:ss"           # after the two-digit year is expanded
WORKBOOK_PATTERN = "M/d/yyyy h:mm:ss a"          # 1/2/2024 3:04:00 PM
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_OFFSET = r"^([+-][0-9]{2}):?([0-9]{2})$"


def normalized_offset(offset: Column) -> Column:
    """``-0700`` or ``-07:00`` -> ``-07:00``; anything else -> null."""
    return F.when(offset.rlike(_OFFSET), F.regexp_replace(offset, _OFFSET, "$1:$2"))


def local_to_utc(text: Column, offset: Column, pattern: str) -> Column:
    """Parse ``text`` in ``pattern`` at the fixed ``offset`` (``+hh:mm``)."""
    return F.try_to_timestamp(F.concat(text, offset), F.lit(pattern + "XXX"))


def expand_two_digit_year(text: Column) -> Column:
    """``MM/dd/yy ...`` -> ``MM/dd/yyyy ...``; 69-99 mean 19xx, 00-68 20xx."""
    yy = F.substring(text, 7, 2)
    century = F.when(yy >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    rest = F.substring(text, 7, 1 << 20)
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2} "),
                  F.concat(F.substring(text, 1, 6), century, rest))


def logger_time(text: Column, offset: Column) -> Column:
    return local_to_utc(text, offset, LOGGER_PATTERN)


def portal_time(text: Column, offset: Column) -> Column:
    return local_to_utc(expand_two_digit_year(text), offset, PORTAL_PATTERN)


def workbook_time(date_text: Column, time_text: Column, offset: Column) -> Column:
    return local_to_utc(F.concat(date_text, F.lit(" "), time_text), offset, WORKBOOK_PATTERN)


def iso_millis(ts: Column) -> Column:
    """UTC instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (session zone is UTC)."""
    return F.date_format(ts, ISO_MILLIS)
