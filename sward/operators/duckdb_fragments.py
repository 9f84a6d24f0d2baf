"""DuckDB SQL fragments shared by the reference SQL that tests compare queries with.

Each fragment restates a column rule (run ID slices, date layouts, site
codes) in DuckDB's dialect, independently of the Spark expressions.
"""

from __future__ import annotations


def whole_number(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def token(file_col: str, i: int, start: int, length: int) -> str:
    return f"substring(string_split({file_col}, '_')[{i}], {start}, {length})"


def decoded(file_col: str = "File") -> str:
    """The seven run parameters as a SELECT list."""
    fert = token(file_col, 6, 9, 4)
    irr = token(file_col, 7, 11, 3)
    return ",\n".join(
        [
            f"{whole_number(token(file_col, 1, 2, 4))} AS Year",
            f"{whole_number(token(file_col, 5, 5, 3))} AS SoilWater",
            f"(CASE WHEN {fert} = 'Low' THEN 1 WHEN {fert} = 'Med' THEN 2 ELSE 3 END) AS SoilFertility",
            f"(CASE WHEN {irr} = 'Off' THEN 0 WHEN {irr} = 'On' THEN 1 END) AS Irrigation",
            f"{whole_number(token(file_col, 2, 2, 2))} AS FertMonth",
            f"{whole_number(token(file_col, 3, 2, 2))} AS FertDay",
            f"{whole_number(token(file_col, 4, 11, 3))} AS FertRate",
        ]
    )


def run_site(file_col: str = "File") -> str:
    return f"right({file_col}, 5)"


def weather_site(col: str = "Weather") -> str:
    return f"left({col}, 5)"


_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
         "october", "november", "december"]


def run_date(col: str = "Date") -> str:
    pat = "'^([0-9]{1,2})/([A-Za-z]+)/([0-9]{4})$'"
    name = f"lower(regexp_extract({col}, {pat}, 2))"
    whens = " ".join(
        f"WHEN {name} IN ('{a}', '{b}') THEN {i}" for i, (a, b) in enumerate(zip(_MONTHS, _FULL), start=1)
    )
    month = f"(CASE {whens} END)"
    text = (
        f"lpad(regexp_extract({col}, {pat}, 1), 2, '0') || '/' || lpad(CAST({month} AS VARCHAR), 2, '0')"
        f" || '/' || regexp_extract({col}, {pat}, 3)"
    )
    return f"(CASE WHEN regexp_matches({col}, {pat}) THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)"


def weather_date(col: str = "Date") -> str:
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$'"
    text = (
        f"lpad(regexp_extract({col}, {pat}, 1), 2, '0') || '/' || lpad(regexp_extract({col}, {pat}, 2), 2, '0')"
        f" || '/' || regexp_extract({col}, {pat}, 3)"
    )
    return f"(CASE WHEN regexp_matches({col}, {pat}) THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)"


def day(col: str = "DaysRelative") -> str:
    """Truncation toward zero, as an integer."""
    return f"TRY_CAST(trunc({col}) AS INTEGER)"
