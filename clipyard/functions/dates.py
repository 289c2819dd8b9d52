"""Parsing of source dates and times. Invalid text gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant in UTC: date, 'T', time, optional fraction of up to 9 digits, 'Z'.
ISO_UTC_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"


def parse_iso_utc(text: Column) -> Column:
    """``2019-03-01T12:34:56Z`` or with a fraction to a timestamp; anything else is null."""
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))


def parse_upload_date(text: Column) -> Column:
    """``yyyyMMdd`` or ``yyyy-MM-dd`` to a date; empty, malformed or impossible dates are null."""
    return (F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
            .when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")))
