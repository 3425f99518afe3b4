-- needs: feed_records
WITH silences AS (
    SELECT
        country_code,
        country_registry.country_name,
        max(extracted_timestamp) AS last_report,
        (SELECT max(extracted_timestamp) FROM feed_records) AS clock
    FROM country_registry
    LEFT JOIN feed_records USING (country_code)
    GROUP BY country_code, country_registry.country_name
)
SELECT
    country_code,
    country_name,
    last_report,
    (date_diff('second', last_report, clock) // 86400)::INT AS silent_days
FROM silences
WHERE last_report IS NULL OR last_report < clock - INTERVAL 7 DAYS
