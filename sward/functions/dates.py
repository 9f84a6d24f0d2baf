"""Parsing the two text date layouts of the inputs into calendar dates.

Both parsers are native column expressions: a regular expression checks the
whole text, and ``try_to_date`` rejects impossible days, so bad text becomes
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, full and as 3-letter abbreviations, matched in any letter case.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_RUN_DATE = r"^([0-9]{1,2})/([A-Za-z]+)/([0-9]{4})$"
_WEATHER_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"


def _month_lookup() -> Column:
    lookup = {}
    for number, name in enumerate(MONTH_NAMES, start=1):
        lookup[name.lower()] = number
        lookup[name[:3].lower()] = number
    pairs = []
    for name, number in lookup.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def _from_parts(day: Column, month: Column, year: Column) -> Column:
    return F.try_to_date(F.concat_ws("/", day, month, year), "d/M/yyyy")


def parse_run_date(text: Column) -> Column:
    """'05/Mar/1990', '5/MAR/1990' or '05/March/1990' to 1990-03-05; anything else NULL.

    One regular expression validates the layout; the parts then come from a
    plain split, and ``try_to_date`` rejects impossible days.
    """
    parts = F.split(text, "/")
    month = F.try_element_at(_month_lookup(), F.lower(parts.getItem(1)))
    parsed = _from_parts(parts.getItem(0), month.cast("string"), parts.getItem(2))
    return F.when(text.rlike(_RUN_DATE), parsed)


def parse_weather_date(text: Column) -> Column:
    """'01/02/1980', '1/2/1980' or '01/02/1980 00:00' to 1980-02-01; anything else NULL."""
    parts = F.split(F.substring_index(text, " ", 1), "/")
    parsed = _from_parts(parts.getItem(0), parts.getItem(1), parts.getItem(2))
    return F.when(text.rlike(_WEATHER_DATE), parsed)

