-- Every poll with its status, and its body as JSON if that is well-formed.
SELECT
    poll_id,
    source_id,
    make_timestamp(epoch_us(polled_at)) AS poll_time,
    response_body,
    CASE WHEN json_valid(response_body) THEN response_body END AS body,
    CASE
        WHEN json_type(body, '$.Countries') = 'ARRAY' THEN 'usable'
        WHEN json_type(body, '$.message') <> 'NULL' THEN 'not_ready'
        ELSE 'broken'
    END AS status
FROM summary_polls
