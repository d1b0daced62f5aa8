"""Post date labels to calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds per unit of a relative label such as '5 h'.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}
# Hours added to the capture time before a relative label is subtracted.
RELATIVE_OFFSET_HOURS = 6
DATE_FORMAT = "d MMMM yyyy"
# A label that reaches back further points before the calendar's first year.
MAX_RELATIVE_SECONDS = 100_000_000_000
_RELATIVE = r"(?U)^\s*([0-9]+)\s+([smhdw])\s*$"


def resolve_post_date(label: Column, captured_at: Column, offset_hours: int = RELATIVE_OFFSET_HOURS) -> Column:
    """Resolve a post's date label against the capture time (UTC).

    The label is cut at its first ' at'.  When its last word is one character,
    the rest reads 'N u' (u in s, m, h, d, w) and the date is that of the
    capture time plus ``offset_hours`` minus N units.  When the last word is all
    digits the rest reads day, full month name, year.  Otherwise the capture's
    year is appended and read the same way, with no shift.  Anything else is
    null, never an error.
    """
    rest = F.substring_index(label, " at", 1)
    words = F.regexp_extract_all(rest, F.lit(r"(?U)\S+"), 0)
    last = F.try_element_at(words, F.lit(-1))
    amount = F.regexp_extract(rest, _RELATIVE, 1)
    unit = F.regexp_extract(rest, _RELATIVE, 2)
    factor = F.coalesce(*[F.when(unit == k, F.lit(v)) for k, v in UNIT_SECONDS.items()])
    seconds = F.try_multiply(amount.try_cast("bigint"), factor)
    shifted = (captured_at + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
               - F.make_dt_interval(secs=seconds.try_cast("decimal(18,6)")))
    relative = F.when((amount != "") & (seconds < MAX_RELATIVE_SECONDS), F.to_date(shifted))
    full = F.try_to_date(rest, DATE_FORMAT)
    yearless = F.try_to_date(F.concat(rest, F.lit(" "), F.year(captured_at).cast("string")), DATE_FORMAT)
    return (F.when(last.isNull(), F.lit(None).cast("date"))
            .when(F.char_length(last) == 1, relative)
            .when(last.rlike(r"^[0-9]+$"), full)
            .otherwise(yearless))
