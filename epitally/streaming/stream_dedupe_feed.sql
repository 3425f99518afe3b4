SELECT DISTINCT decode(payload) AS feed_line FROM feed_messages WHERE octet_length(payload) > 0
