"""Text helpers for the rendered digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(text) -> Column:
    """Escape '&', '<' and '>' (ampersand first); null stays null."""
    t = _col(text)
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    return F.replace(t, F.lit(">"), F.lit("&gt;"))


def truncated_int_text(value) -> Column:
    """A double truncated toward zero and written as an integer (-2.7 -> '-2')."""
    return _col(value).cast("double").cast("long").cast("string")


def precip_text(probability, kind) -> Column:
    """'<P>% chance of <kind>.' with P = probability x 100 truncated; null if either is null."""
    pct = (_col(probability).cast("double") * F.lit(100.0)).cast("long").cast("string")
    return F.concat(pct, F.lit("% chance of "), _col(kind), F.lit("."))


def high_text(value) -> Column:
    """'🌡️⬆️ of <H>°F.' for the day's high, truncated toward zero."""
    return F.concat(F.lit("🌡️⬆️ of "), truncated_int_text(value), F.lit("°F."))


def low_text(value) -> Column:
    """'🌡️⬇️ of <L>°F.' for the day's low, truncated toward zero."""
    return F.concat(F.lit("🌡️⬇️ of "), truncated_int_text(value), F.lit("°F."))


def minutes_from_seconds(seconds) -> Column:
    """Seconds to minutes at one decimal, rounding half to even."""
    return F.bround(_col(seconds).cast("double") / F.lit(60.0), 1)


def one_decimal_text(value) -> Column:
    """A double written with exactly one decimal, e.g. '0.1', '12.0'."""
    return F.regexp_replace(F.format_number(_col(value), 1), ",", "")


def trimmed(text) -> Column:
    """A text column without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
