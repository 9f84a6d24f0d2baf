"""Study settings: column names, keys, feature windows, periods and scopes.

The values below are the published study's defaults. Every operator takes
them as arguments, so a different study only passes different values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Scenario key: one management scenario at one site, before choosing a rate.
SCENARIO_KEY = ["Weather", "Year", "SoilWater", "SoilFertility", "Irrigation", "FertMonth", "FertDay"]
# Run key: a scenario at one fertiliser rate; one feature row per run key.
RUN_KEY = SCENARIO_KEY + ["FertRate"]
# Run parameters decoded from the run ID, in the order they are stored.
RUN_PARAMETERS = ["Year", "SoilWater", "SoilFertility", "Irrigation", "FertMonth", "FertDay", "FertRate"]

# Daily weather variables, in the order their averages are laid out.
WEATHER_VARIABLES = ["Rain", "MaxT", "MinT", "RH", "VP", "Wind", "Radn", "PET"]
# Simulated state variables averaged as features in the published study.
STATE_VARIABLES = [
    "AboveGroundWt",
    "NetGrowthWt",
    "NetPotentialGrowthWt",
    "SoilWater300",
    "SoilTemp300",
    "SoilTemp050",
    "AboveGroundNConc",
]

# Run parameters that enter a model; Weather, Year and FertDay do not.
MODEL_PARAMETERS = ["SoilWater", "SoilFertility", "Irrigation", "FertMonth", "FertRate"]

LABEL = "target_var"
SCOPES = ["global", "regional", "local"]
LOCATION_TYPES = ["known", "unknown"]
# Cohort key: which training set a model learns from.
COHORT_KEY = ["model_type", "location_type", "location"]

# Label rows kept: exact pasture type, case and spaces included.
LABEL_PASTURE_TYPE = "GrassClover"

# Days 0 to 65 after fertilisation hold the control run's harvests.
BASELINE_FIRST_DAY = 0
BASELINE_LAST_DAY = 65

# Mean Earth radius in kilometres, used by the haversine distance.
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class FeatureWindow:
    """Which days and variables become run features.

    Days are kept when ``lower <= day < upper`` (the upper limit is exclusive,
    as the published study filters). Buckets of ``width`` days start at
    ``-(upper - lower + 1)`` and step by ``width`` while a whole bucket fits
    before ``-width + 1``; a trailing partial bucket is dropped.
    """

    lower: int = -28
    upper: int = -1
    widths: tuple[int, ...] = (7,)
    weather: bool = True
    state: bool = True
    state_variables: tuple[str, ...] = tuple(STATE_VARIABLES)
    weather_variables: tuple[str, ...] = tuple(WEATHER_VARIABLES)
    drop_zero_baseline: bool = False

    def bucket_starts(self, width: int) -> list[int]:
        total_days = self.upper - self.lower + 1
        return list(range(-total_days, -width + 1, width))

    def buckets(self) -> list[tuple[str, str, int, int]]:
        """(family, variable, first day, last day) of every average, in column order."""
        out = []
        families = []
        if self.weather:
            families.append(("weather", self.weather_variables))
        if self.state:
            families.append(("state", self.state_variables))
        for family, variables in families:
            for width in self.widths:
                for variable in variables:
                    for start in self.bucket_starts(width):
                        out.append((family, variable, start, start + width - 1))
        return out

    def feature_names(self) -> list[str]:
        return [feature_name(v, a, b) for _, v, a, b in self.buckets()]


def day_token(day: int) -> str:
    """A day offset as a column-name token: -28 is 'm28', 5 is '5'."""
    return f"m{-day}" if day < 0 else str(day)


def feature_name(variable: str, first_day: int, last_day: int) -> str:
    return f"avg_{variable}_{day_token(first_day)}_{day_token(last_day)}"


@dataclass(frozen=True)
class StudyPeriods:
    """Training and test years, taken from the run ID's year."""

    train_first: int = 1979
    train_last: int = 2010
    test_first: int = 2011
    test_last: int = 2018


@dataclass(frozen=True)
class ForestGrid:
    """Random-forest search space and budget."""

    n_trees: tuple[int, ...] = tuple(range(10, 16))
    max_depth: tuple[int, ...] = (2, 3)
    folds: int = 3
    budget: int = 2
    seed: int = 42
    # Score a setting by the mean absolute fold R2 (as the study does); False uses the signed mean.
    absolute_score: bool = True

    def settings(self) -> list[tuple[int, int]]:
        return [(t, d) for t in self.n_trees for d in self.max_depth]


@dataclass(frozen=True)
class Study:
    window: FeatureWindow = field(default_factory=FeatureWindow)
    periods: StudyPeriods = field(default_factory=StudyPeriods)
    grid: ForestGrid = field(default_factory=ForestGrid)


DEFAULT_STUDY = Study()


def model_inputs(window: FeatureWindow = FeatureWindow()) -> list[str]:
    """The model's input columns: five run parameters and every feature average."""
    return MODEL_PARAMETERS + window.feature_names()
