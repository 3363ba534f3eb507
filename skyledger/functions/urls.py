"""URL expressions for page requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET_PARAM = r"([?&])offset=[^&#]*"


def url_offset(url: Column) -> Column:
    """Integer value of the first ``offset`` query parameter; null when absent or not an integer.

    ``'...?limit=100&offset=6800'`` gives 6800.  Characters that a strict URL
    may not hold, such as spaces, don't matter.
    """
    query = F.regexp_extract(url, r"^[^?#]*[?]([^#]*)", 1)
    return F.regexp_extract(query, r"(?:^|&)offset=([^&]*)", 1).try_cast("bigint")


def set_offset(url: Column, offset: Column) -> Column:
    """The URL with its ``offset`` parameter set to ``offset`` (added when missing)."""
    value = offset.cast("string")
    replaced = F.regexp_replace(url, F.lit(_OFFSET_PARAM), F.concat(F.lit("$1offset="), value))
    appended = F.concat(url, F.when(F.instr(url, "?") > 0, F.lit("&")).otherwise(F.lit("?")), F.lit("offset="), value)
    return F.when(url.rlike(_OFFSET_PARAM), replaced).otherwise(appended)


def with_query(base: str, params: dict[str, Column]) -> Column:
    """``base?k1=v1&k2=v2`` with values taken from columns (used for request URLs)."""
    parts = []
    for i, (name, value) in enumerate(params.items()):
        parts += [F.lit(("?" if i == 0 else "&") + name + "="), value.cast("string")]
    return F.concat(F.lit(base), *parts)
