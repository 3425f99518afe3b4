-- needs: poll_statuses
SELECT
    source_id,
    count(*) AS poll_count,
    count(*) FILTER (status = 'usable') AS usable_count,
    count(*) FILTER (status = 'not_ready') AS not_ready_count,
    count(*) FILTER (status = 'broken') AS broken_count,
    usable_count - count(DISTINCT response_body) FILTER (status = 'usable') AS repeat_count,
    max(poll_time) FILTER (status = 'usable') AS last_usable_at
FROM poll_statuses
GROUP BY source_id
