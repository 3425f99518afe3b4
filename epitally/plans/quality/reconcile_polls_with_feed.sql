-- needs: summary_entries, standing_records
WITH polled AS (
    SELECT country_code, report_time, counts
    FROM summary_entries
    WHERE country_code IS NOT NULL AND report_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, report_time ORDER BY poll_id DESC, entry_index DESC
    )
), feed AS (
    SELECT country_code, extracted_timestamp AS report_time, counts
    FROM standing_records
    WHERE country_code <> 'Global'
)
SELECT
    country_code,
    report_time,
    CASE
        WHEN feed.counts IS NULL THEN 'only_polled'
        WHEN polled.counts IS NULL THEN 'only_feed'
        WHEN polled.counts[9:14] IS NOT DISTINCT FROM feed.counts[9:14] THEN 'same'
        ELSE 'different'
    END AS status,
    polled.counts[11] AS polled_cases,
    feed.counts[11] AS feed_cases
FROM polled
FULL JOIN feed USING (country_code, report_time)
WHERE report_time >= (SELECT min(report_time) FROM polled)
    AND report_time >= (SELECT min(report_time) FROM feed)
    AND report_time <= (SELECT max(report_time) FROM polled)
    AND report_time <= (SELECT max(report_time) FROM feed)
