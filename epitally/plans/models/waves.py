"""Split each country's case curve into epidemic waves.

Daily cases are capped to suppress one-day spikes and smoothed to remove weekly seasonality. A peak
requires a significant rise before it or a significant fall after it, and a wave spans from one
trough to the next.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from epitally.functions import utc
from epitally.functions.sequences import make_array_udf
from epitally.operators import series
from epitally.operators.versions import filter_countries
from epitally.sources.inputs import read_table

_WAVES_SCHEMA = (
    "array<struct<start_day: int, peak_day: int, end_day: int, peak_daily_cases: double,"
    " total_cases: bigint, rise_seen: boolean, fall_seen: boolean>>"
)

# Minimum swing on the square-root scale, where count noise is roughly constant across levels.
_MIN_ROOT_SWING = 1.0

# Cap each report at this multiple of the third-highest value in its centred seven-report window,
# so that backlogs and data entry errors are not detected as waves.
_SPIKE_FACTOR = 1.5


def smooth_case_curve(days: np.ndarray, cases: np.ndarray) -> np.ndarray:
    """Spread catch-up reports over missing days, cap spikes and apply a 7-day average twice."""
    days_covered = np.diff(days, prepend=days[0] - 1)
    rates = np.maximum(cases, 0) / days_covered
    windows = sliding_window_view(
        np.pad(rates, utc.WEEK_DAYS // 2, "reflect"), utc.WEEK_DAYS
    )
    curve = np.repeat(
        np.minimum(rates, _SPIKE_FACTOR * np.sort(windows)[:, -3]), days_covered
    )
    weights = np.convolve(np.ones(utc.WEEK_DAYS), np.ones(utc.WEEK_DAYS))
    centred = slice(utc.WEEK_DAYS - 1, utc.WEEK_DAYS - 1 + len(curve))
    return (np.convolve(curve, weights) / np.convolve(np.ones(len(curve)), weights))[
        centred
    ]


def find_turning_points(curve: Sequence[float], swing: float) -> list[int]:
    """Return the indices of alternating troughs and peaks with a ratio of at least ``swing``."""

    def is_significant_swing(high: int, low: int) -> bool:
        exceeds_noise = curve[high] ** 0.5 - curve[low] ** 0.5 >= _MIN_ROOT_SWING
        return exceeds_noise and curve[high] >= swing * curve[low]

    points = []
    low = high = 0
    rising = None
    for day, level in enumerate(curve):
        low = day if level < curve[low] else low
        high = day if level > curve[high] else high
        if rising is not True and is_significant_swing(day, low):
            points.append(low)
            rising, high = True, day
        elif rising is not False and is_significant_swing(high, day):
            points.append(high)
            rising, low = False, day
    return [*points, high if rising else low] if points else []


def _extract_waves(
    days: Sequence[int], cases: Sequence[int], swing: float
) -> list[tuple]:
    report_days = np.array(days)
    counts = np.array(cases)
    curve = smooth_case_curve(report_days, counts).tolist()
    points = [None, *find_turning_points(curve, swing), None]
    waves = []
    for prev_point, peak, next_point in zip(
        points, points[1:], points[2:], strict=False
    ):
        if curve[peak] > curve[next_point if prev_point is None else prev_point]:
            start = days[0] + (prev_point + 1 if waves else prev_point or 0)
            end = days[-1] if next_point is None else days[0] + next_point
            total = int(counts[(report_days >= start) & (report_days <= end)].sum())
            rise_fall_flags = (prev_point is not None, next_point is not None)
            waves.append(
                (start, days[0] + peak, end, curve[peak], total, *rise_fall_flags)
            )
    return waves


def find_waves(reports: DataFrame, swing: float = 2.0) -> DataFrame:
    """Return one row per country and wave, omitting curves that never vary by a ``swing`` factor.

    ``rise_seen`` is false for a wave already in progress when the country's reports begin, and
    ``fall_seen`` for one with no significant decline yet. ``peak_daily_cases`` is smoothed.
    """
    waves = make_array_udf(partial(_extract_waves, swing=swing), _WAVES_SCHEMA)(
        "days", "values"
    )
    return (
        series.collect_series(
            series.daily_counts(filter_countries(reports)), "daily_cases"
        )
        .select("country_code", posexplode(waves).alias("position", "wave"))
        .selectExpr(
            "country_code",
            "position + 1 AS wave_number",
            "date_from_unix_date(wave.start_day) AS start_day",
            "date_from_unix_date(wave.peak_day) AS peak_day",
            "date_from_unix_date(wave.end_day) AS end_day",
            "wave.end_day - wave.start_day + 1 AS wave_days",
            "wave.peak_daily_cases",
            "wave.total_cases",
            "wave.rise_seen",
            "wave.fall_seen",
        )
    )


def detect_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's epidemic waves with their start, peak, end and size."""
    return find_waves(read_table(spark, data_dir, "country_reports"))
