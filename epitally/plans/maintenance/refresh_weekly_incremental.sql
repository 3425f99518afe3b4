-- needs: feed_records, standing_records
WITH loads AS (
    SELECT country_code, week_start, max(arrival_month) AS last_load FROM feed_records GROUP BY ALL
)
SELECT
    country_code,
    week_start AS window_start,
    count(*) AS record_count,
    sum(country_new_confirmed)::BIGINT AS weekly_new_cases,
    sum(country_new_deaths)::BIGINT AS weekly_new_deaths,
    last_load
FROM standing_records
JOIN loads USING (country_code, week_start)
GROUP BY ALL
