"""Schemas for the feed record and the five published results."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """A field type in the text formats; the enum value is its Spark SQL type."""

    TEXT = "string"
    COUNT = "bigint"
    DOUBLE = "double"
    DECIMAL = "decimal(10,6)"
    TIME = "timestamp"


# The code that sources use for worldwide totals. It is not a country.
GLOBAL_CODE = "Global"

# The default continent for codes missing from the lookup.
OTHER_CONTINENT = "Other"

# Each measure is reported twice: as the change since the previous report and as a cumulative total.
MEASURES = ("confirmed", "deaths", "recovered")
COUNTS = tuple(
    f"{prefix}_{measure}" for prefix in ("new", "total") for measure in MEASURES
)

# Feed fields in positional order. Country counts are ordered differently from global counts.
FEED_FIELDS: Mapping[str, FieldType] = {
    "global_new_confirmed": FieldType.COUNT,
    "global_new_deaths": FieldType.COUNT,
    "global_new_recovered": FieldType.COUNT,
    "global_total_confirmed": FieldType.COUNT,
    "global_total_deaths": FieldType.COUNT,
    "global_total_recovered": FieldType.COUNT,
    "country_code": FieldType.TEXT,
    "country_name": FieldType.TEXT,
    "country_new_deaths": FieldType.COUNT,
    "country_new_recovered": FieldType.COUNT,
    "country_new_confirmed": FieldType.COUNT,
    "country_total_deaths": FieldType.COUNT,
    "country_total_confirmed": FieldType.COUNT,
    "country_total_recovered": FieldType.COUNT,
    "country_slug": FieldType.TEXT,
    "extracted_timestamp": FieldType.TIME,
}


@dataclass(frozen=True, eq=False)
class Result:
    """The JSON message schema and delimited-text storage schema of a published result.

    Attributes:
        name: Name of its topic, directory and table.
        title: Display name.
        message_keys: JSON keys in message order. Lowercased, they are the column names.
        stored_columns: Columns in storage order, which differs from message order.
        key: Columns that identify a row; a later message with the same key supersedes it.
            Empty for append-only results.
        time_column: The event-time column.
        cases_column: The column that holds new cases.
        deaths_column: The column that holds new deaths.
    """

    name: str
    title: str
    message_keys: tuple[str, ...]
    stored_columns: Mapping[str, FieldType]
    key: tuple[str, ...]
    time_column: str
    cases_column: str
    deaths_column: str

    @property
    def columns(self) -> list[str]:
        """The column names in message order."""
        return [key.lower() for key in self.message_keys]


GLOBAL_METRICS = Result(
    name="global_metrics",
    title="Global Metrics",
    message_keys=(
        "Global_new_confirmed",
        "Global_new_deaths",
        "Global_new_recovered",
        "Global_total_confirmed",
        "Global_total_deaths",
        "Global_total_recovered",
        "Extracted_timestamp",
    ),
    stored_columns={
        "global_new_confirmed": FieldType.COUNT,
        "global_new_deaths": FieldType.COUNT,
        "global_new_recovered": FieldType.COUNT,
        "global_total_confirmed": FieldType.COUNT,
        "global_total_deaths": FieldType.COUNT,
        "global_total_recovered": FieldType.COUNT,
        "extracted_timestamp": FieldType.TIME,
    },
    key=(),
    time_column="extracted_timestamp",
    cases_column="global_new_confirmed",
    deaths_column="global_new_deaths",
)

COUNTRY_METRICS = Result(
    name="country_metrics",
    title="Country Metrics",
    message_keys=(
        "Country_code",
        "Country_name",
        "Country_new_deaths",
        "Country_new_recovered",
        "Country_new_confirmed",
        "Extracted_timestamp",
        "Recovery_Rate",
        "Death_Rate",
    ),
    stored_columns={
        "country_code": FieldType.TEXT,
        "country_name": FieldType.TEXT,
        "country_new_deaths": FieldType.COUNT,
        "country_new_confirmed": FieldType.COUNT,
        "country_new_recovered": FieldType.COUNT,
        "death_rate": FieldType.DECIMAL,
        "recovery_rate": FieldType.DECIMAL,
        "extracted_timestamp": FieldType.TIME,
    },
    key=(),
    time_column="extracted_timestamp",
    cases_column="country_new_confirmed",
    deaths_column="country_new_deaths",
)

CONTINENT_METRICS = Result(
    name="continent_metrics",
    title="Continent Metrics",
    message_keys=(
        "Continent",
        "window_start",
        "window_end",
        "Continent_New_Cases",
        "Continent_New_Deaths",
        "Continent_New_Recovered",
        "Avg_Death_Rate",
        "Avg_Recovery_Rate",
    ),
    stored_columns={
        "continent": FieldType.TEXT,
        "continent_new_cases": FieldType.COUNT,
        "continent_new_deaths": FieldType.COUNT,
        "continent_new_recovered": FieldType.COUNT,
        "avg_death_rate": FieldType.DOUBLE,
        "avg_recovery_rate": FieldType.DOUBLE,
        "window_start": FieldType.TIME,
        "window_end": FieldType.TIME,
    },
    key=("continent", "window_start"),
    time_column="window_start",
    cases_column="continent_new_cases",
    deaths_column="continent_new_deaths",
)

WEEKLY_METRICS = Result(
    name="weekly_metrics",
    title="Weekly Metrics",
    message_keys=(
        "Country_code",
        "Country_name",
        "window_start",
        "window_end",
        "Weekly_New_Cases",
        "Weekly_New_Deaths",
        "Weekly_Death_Rate",
        "Weekly_Growth_Rate",
    ),
    stored_columns={
        "country_code": FieldType.TEXT,
        "country_name": FieldType.TEXT,
        "weekly_death_rate": FieldType.DOUBLE,
        "weekly_new_cases": FieldType.COUNT,
        "weekly_new_deaths": FieldType.COUNT,
        "window_start": FieldType.TIME,
        "window_end": FieldType.TIME,
        "weekly_growth_rate": FieldType.DOUBLE,
    },
    key=("country_code", "country_name", "window_start"),
    time_column="window_start",
    cases_column="weekly_new_cases",
    deaths_column="weekly_new_deaths",
)

TOP_COUNTRIES_METRICS = Result(
    name="top_countries_metrics",
    title="Top Countries Metrics",
    message_keys=(
        "Country_code",
        "Country_name",
        "window_start",
        "window_end",
        "Total_Cases",
        "Total_Deaths",
        "Average_Death_Rate",
        "Monthly_Avg_Cases",
        "Monthly_Avg_Deaths",
    ),
    stored_columns={
        "country_name": FieldType.TEXT,
        "country_code": FieldType.TEXT,
        "average_death_rate": FieldType.DOUBLE,
        "monthly_avg_cases": FieldType.DOUBLE,
        "monthly_avg_deaths": FieldType.DOUBLE,
        "total_cases": FieldType.COUNT,
        "total_deaths": FieldType.COUNT,
        "window_start": FieldType.TIME,
        "window_end": FieldType.TIME,
    },
    key=("country_code", "country_name", "window_start"),
    time_column="window_start",
    cases_column="total_cases",
    deaths_column="total_deaths",
)

WINDOWED_RESULTS = (CONTINENT_METRICS, WEEKLY_METRICS, TOP_COUNTRIES_METRICS)
RESULTS = (GLOBAL_METRICS, COUNTRY_METRICS, *WINDOWED_RESULTS)
