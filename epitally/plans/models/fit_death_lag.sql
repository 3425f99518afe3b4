-- needs: daily_counts
WITH fits AS (
    SELECT
        later.country_code,
        (later.report_day - earlier.report_day)::INT AS lag_days,
        count(*) AS pair_count,
        corr(later.daily_deaths, earlier.daily_cases) AS correlation,
        regr_slope(later.daily_deaths, earlier.daily_cases) AS deaths_per_case
    FROM daily_counts AS later
    JOIN daily_counts AS earlier
        ON earlier.country_code = later.country_code
        AND earlier.report_day BETWEEN later.report_day - 21 AND later.report_day
    GROUP BY 1, 2
    HAVING count(*) >= 30
        AND min(later.daily_deaths) < max(later.daily_deaths)
        AND min(earlier.daily_cases) < max(earlier.daily_cases)
), best AS (
    SELECT * FROM fits
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY country_code) - 1e-9
)
SELECT * FROM best
QUALIFY lag_days = min(lag_days) OVER (PARTITION BY country_code)
