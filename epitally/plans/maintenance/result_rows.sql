-- The time, new cases and new deaths of every row of the five results.
-- needs: global_metrics, country_metrics, continent_weekly, country_weekly, top_countries
SELECT
    'global_metrics' AS result_name,
    extracted_timestamp AS moment,
    global_new_confirmed AS cases,
    global_new_deaths AS deaths
FROM global_metrics
UNION ALL
SELECT 'country_metrics', extracted_timestamp, country_new_confirmed, country_new_deaths
FROM country_metrics
UNION ALL
SELECT 'continent_metrics', window_start, continent_new_cases, continent_new_deaths
FROM continent_weekly
UNION ALL
SELECT 'weekly_metrics', window_start, weekly_new_cases, weekly_new_deaths FROM country_weekly
UNION ALL
SELECT 'top_countries_metrics', window_start, total_cases, total_deaths FROM top_countries
