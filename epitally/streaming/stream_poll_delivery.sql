-- needs: summary_entries, feed_records
SELECT
    poll_id,
    entry_index,
    entry.country_code,
    report_time,
    count(message_id) AS match_count,
    min(arrival) AS first_arrival
FROM summary_entries AS entry
LEFT JOIN feed_records AS record
    ON record.country_code = entry.country_code
    AND extracted_timestamp = report_time
    AND arrival BETWEEN poll_time - INTERVAL 1 HOUR AND poll_time + INTERVAL 1 HOUR
WHERE entry.country_code IS NOT NULL AND report_time IS NOT NULL
GROUP BY ALL
