-- needs: feed_records
WITH known AS (
    SELECT country_code, week_start, age, coalesce(country_new_confirmed, 0) AS cases
    FROM feed_records
    JOIN (VALUES (7), (14), (37), (NULL)) AS moments(age)
        ON age IS NULL OR arrival < week_start + to_days(age)
    WHERE country_code IS NOT NULL AND extracted_timestamp IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY country_code, extracted_timestamp, age)
)
SELECT
    country_code,
    week_start AS window_start,
    sum(if(age = 7, cases, 0))::BIGINT AS cases_at_end,
    sum(if(age = 14, cases, 0))::BIGINT AS cases_after_7d,
    sum(if(age = 37, cases, 0))::BIGINT AS cases_after_30d,
    sum(if(age IS NULL, cases, 0))::BIGINT AS cases_final
FROM known
GROUP BY country_code, week_start
