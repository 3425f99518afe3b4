-- needs: feed_records, continent_records
SELECT
    trigger_month,
    continent,
    week_start AS window_start,
    sum(country_new_confirmed)::BIGINT AS continent_new_cases,
    sum(country_new_deaths)::BIGINT AS continent_new_deaths
FROM (SELECT DISTINCT arrival_month AS trigger_month FROM feed_records)
JOIN continent_records ON arrival_month <= trigger_month
GROUP BY ALL
