-- needs: continent_records
WITH spread AS (
    SELECT *, extracted_timestamp::DATE - to_days(unnest(range(14))::INT) AS window_start
    FROM continent_records
)
SELECT
    continent,
    window_start,
    window_start + INTERVAL 14 DAYS AS window_end,
    count(*) AS record_count,
    sum(country_new_confirmed)::BIGINT AS new_cases,
    sum(country_new_deaths)::BIGINT AS new_deaths
FROM spread
GROUP BY continent, window_start
