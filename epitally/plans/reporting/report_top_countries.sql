-- needs: stored_fields
SELECT
    (row_number() OVER (ORDER BY counts[4] DESC, texts[2] NULLS LAST))::INT AS place,
    texts[2] AS country_name,
    counts[4] AS country_new_confirmed
FROM stored_fields
WHERE folder = 'country_metrics' AND counts[4] > 0
QUALIFY place <= 3
