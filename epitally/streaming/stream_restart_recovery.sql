-- needs: feed_records
SELECT
    country_code,
    country_name,
    week_start AS window_start,
    count(*) AS record_count,
    sum(country_new_confirmed)::BIGINT AS weekly_new_cases,
    sum(country_new_deaths)::BIGINT AS weekly_new_deaths,
    count(*) FILTER (arrival < TIMESTAMP '2024-06-01') AS records_at_stop
FROM feed_records
WHERE extracted_timestamp IS NOT NULL
GROUP BY ALL
