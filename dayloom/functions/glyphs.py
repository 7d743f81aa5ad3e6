"""Display glyphs for forecast condition codes and moon phases."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forecast condition code -> glyph shown beside the day's summary.
ICON_GLYPHS = {
    "clear-day": "☀️",
    "clear-night": "🌕",
    "rain": "☔",
    "snow": "❄️",
    "sleet": "☔",
    "wind": "💨",
    "fog": "🌫️",
    "cloudy": "☁️",
    "partly-cloudy-day": "⛅",
    "partly-cloudy-night": "⛅",
}

# Moon glyph for each eighth of the lunar cycle, 0 (new) through 8 (new again).
MOON_GLYPHS = ["🌑", "🌒", "🌓", "🌔", "🌕", "🌖", "🌗", "🌘", "🌑"]

# Weather moment names, their tie order and their fixed texts.
SUNSET_GLYPH = "🌇"
SUNRISE_GLYPH = "🌅"


def icon_glyph(code) -> Column:
    """Glyph for an exact condition code; unknown codes and null give null."""
    code = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(ICON_GLYPHS.items())])
    return F.try_element_at(mapping, code)


def moon_eighth(phase) -> Column:
    """Phase x 8 rounded half to even; null outside 0..8."""
    phase = F.col(phase) if isinstance(phase, str) else phase
    e = F.bround(phase.cast("double") * F.lit(8.0), 0)
    return F.when((e >= 0) & (e <= 8), e.cast("int"))


def moon_glyph(phase) -> Column:
    """Glyph of the nearest eighth; 0 and 1 are both new moon."""
    glyphs = F.array(*[F.lit(g) for g in MOON_GLYPHS])
    return F.get(glyphs, moon_eighth(phase))
