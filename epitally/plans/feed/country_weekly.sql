-- needs: feed_records
SELECT
    country_code,
    country_name,
    week_start AS window_start,
    week_start + INTERVAL 7 DAYS AS window_end,
    sum(country_new_confirmed)::BIGINT AS weekly_new_cases,
    sum(country_new_deaths)::BIGINT AS weekly_new_deaths,
    avg(death_rate) AS weekly_death_rate,
    (max(country_new_confirmed) - min(country_new_confirmed))
        / nullif(min(country_new_confirmed), 0) * 100 AS weekly_growth_rate
FROM feed_records
WHERE extracted_timestamp IS NOT NULL
GROUP BY country_code, country_name, week_start
