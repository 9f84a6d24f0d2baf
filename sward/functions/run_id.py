"""Decoding run parameters from a run ID such as
``Y1990_M03_D15_Fertiliser020_Soil060_SoilFertLow_IrrigationOff_W0001``.

The ID is split on ``_`` and each parameter is a fixed 1-based character
slice of one token. Missing tokens and non-numeric slices give NULL, never an
error, so one malformed ID cannot stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (output column, token number, first character, length) of each numeric parameter.
NUMERIC_SLICES = [
    ("Year", 1, 2, 4),
    ("FertMonth", 2, 2, 2),
    ("FertDay", 3, 2, 2),
    ("FertRate", 4, 11, 3),
    ("SoilWater", 5, 5, 3),
]
# Soil fertility: token 6, characters 9 to 12; Low 1, Med 2, anything else 3.
FERTILITY_SLICE = (6, 9, 4)
FERTILITY_CODES = {"Low": 1, "Med": 2}
FERTILITY_DEFAULT = 3
# Irrigation: token 7, characters 11 to 13; Off 0, On 1, anything else NULL.
IRRIGATION_SLICE = (7, 11, 3)
IRRIGATION_CODES = {"Off": 0, "On": 1}

SITE_LENGTH = 5


def whole_number(text: Column) -> Column:
    """An integer when the text is a whole number (digits with an optional sign), else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def token_slice(file_id: Column, token: int, start: int, length: int) -> Column:
    part = F.try_element_at(F.split(file_id, "_"), F.lit(token))
    return F.substring(part, start, length)


def run_site(file_id: Column) -> Column:
    """The site code: the last five characters of the run ID."""
    return F.substring(file_id, -SITE_LENGTH, SITE_LENGTH)


def weather_site(weather_name: Column) -> Column:
    """The site code of a weather file name: its first five characters, spaces included."""
    return F.substring(weather_name, 1, SITE_LENGTH)


def fertility_code(file_id: Column) -> Column:
    text = token_slice(file_id, *FERTILITY_SLICE)
    expr = F.lit(FERTILITY_DEFAULT)
    for name, code in reversed(list(FERTILITY_CODES.items())):
        expr = F.when(text == name, code).otherwise(expr)
    return expr


def irrigation_code(file_id: Column) -> Column:
    text = token_slice(file_id, *IRRIGATION_SLICE)
    expr = None
    for name, code in IRRIGATION_CODES.items():
        expr = F.when(text == name, code) if expr is None else expr.when(text == name, code)
    return expr


def decoded_columns(file_id: Column) -> dict[str, Column]:
    """All seven run parameters of a run ID, keyed by output column name."""
    cols = {name: whole_number(token_slice(file_id, t, s, n)) for name, t, s, n in NUMERIC_SLICES}
    cols["SoilFertility"] = fertility_code(file_id)
    cols["Irrigation"] = irrigation_code(file_id)
    return cols


def truncated_day(days_relative: Column) -> Column:
    """The relative day as an integer, truncated toward zero; NULL when out of range."""
    return days_relative.try_cast("int")
