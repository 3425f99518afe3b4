-- needs: summary_entries
SELECT
    poll_id,
    entry_index,
    array_to_string(list_transform(
        range(1, 17), lambda i: coalesce(if(i IN (7, 8, 15, 16), fields[i], counts[i]::VARCHAR), '')
    ), ',') AS feed_line
FROM summary_entries
