-- The feed record with the highest id per code and time.
-- needs: feed_records
SELECT *
FROM feed_records
WHERE country_code IS NOT NULL AND extracted_timestamp IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY country_code, extracted_timestamp)
