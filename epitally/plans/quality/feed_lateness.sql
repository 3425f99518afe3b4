-- needs: feed_records
WITH lags AS (
    SELECT
        arrival,
        date_diff('second', extracted_timestamp, max(extracted_timestamp) OVER (ORDER BY arrival))
            AS lag_seconds
    FROM feed_records
    WHERE extracted_timestamp IS NOT NULL
)
SELECT
    arrival::DATE AS arrival_day,
    count(*) AS record_count,
    count(*) FILTER (lag_seconds > 0) AS behind_count,
    count(*) FILTER (lag_seconds > 7 * 86400) AS over_7d_count,
    count(*) FILTER (lag_seconds > 30 * 86400) AS over_30d_count,
    max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY arrival_day
