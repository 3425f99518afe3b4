-- needs: calendar_counts
SELECT
    country_code,
    report_day,
    daily_cases,
    sum(daily_cases) OVER last_week / 7 AS avg_cases_7d,
    sum(daily_deaths) OVER last_week / 7 AS avg_deaths_7d,
    (sum(reported::INT) OVER last_week)::INT AS reported_days
FROM calendar_counts
WINDOW last_week AS (PARTITION BY country_code ORDER BY report_day ROWS 6 PRECEDING)
