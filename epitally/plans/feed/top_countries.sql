-- needs: feed_records
SELECT
    country_code,
    country_name,
    period_start AS window_start,
    period_start + INTERVAL 30 DAYS AS window_end,
    sum(country_new_confirmed)::BIGINT AS total_cases,
    sum(country_new_deaths)::BIGINT AS total_deaths,
    avg(death_rate) AS average_death_rate,
    avg(country_new_confirmed) AS monthly_avg_cases,
    avg(country_new_deaths) AS monthly_avg_deaths
FROM feed_records
WHERE extracted_timestamp IS NOT NULL
GROUP BY country_code, country_name, period_start
ORDER BY total_cases DESC NULLS LAST, country_code NULLS LAST, period_start, country_name NULLS LAST
LIMIT 10
