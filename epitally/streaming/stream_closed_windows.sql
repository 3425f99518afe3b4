-- needs: feed_records, continent_records
SELECT
    continent,
    week_start AS window_start,
    count(*) AS record_count,
    sum(country_new_confirmed)::BIGINT AS continent_new_cases,
    sum(country_new_deaths)::BIGINT AS continent_new_deaths
FROM continent_records
WHERE week_start + INTERVAL 14 DAYS > arrival
    AND week_start + INTERVAL 14 DAYS <= (SELECT max(arrival) FROM feed_records)
GROUP BY ALL
