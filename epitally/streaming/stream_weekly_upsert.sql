-- needs: standing_records
SELECT
    country_code,
    week_start AS window_start,
    count(*) AS record_count,
    sum(country_new_confirmed)::BIGINT AS weekly_new_cases,
    sum(country_new_deaths)::BIGINT AS weekly_new_deaths,
    (max(country_new_confirmed) - min(country_new_confirmed))
        / nullif(min(country_new_confirmed), 0) * 100 AS weekly_growth_rate
FROM standing_records
GROUP BY country_code, week_start
