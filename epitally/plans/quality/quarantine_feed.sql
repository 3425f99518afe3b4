-- needs: feed_records
SELECT
    message_id,
    CASE
        WHEN fields IS NULL OR fields = [''] THEN 'no_payload'
        WHEN len(fields) <> 16 THEN 'field_count'
        WHEN len(list_filter(
            [1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14],
            lambda i: fields[i] <> '' AND counts[i] IS NULL
        )) > 0 THEN 'bad_count'
        WHEN extracted_timestamp IS NULL THEN 'bad_time'
        WHEN country_code = '' THEN 'no_code'
    END AS reason,
    len(fields)::INTEGER AS field_count
FROM feed_records
WHERE reason IS NOT NULL
