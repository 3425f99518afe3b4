-- needs: feed_records
SELECT
    country_code,
    count(*) AS record_count,
    count(*) - count(extracted_timestamp) AS untimed_count,
    coalesce(sum(country_new_confirmed) FILTER (extracted_timestamp IS NULL), 0)::BIGINT
        AS untimed_cases,
    coalesce(sum(country_new_confirmed) FILTER (extracted_timestamp IS NOT NULL), 0)::BIGINT
        AS windowed_cases
FROM feed_records
GROUP BY country_code
HAVING untimed_count > 0
