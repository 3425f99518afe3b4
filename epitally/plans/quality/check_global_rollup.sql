-- needs: standing_records
WITH measures(measure, global_position, country_position) AS (
    VALUES
        ('new_confirmed', 1, 11), ('new_deaths', 2, 9), ('new_recovered', 3, 10),
        ('total_confirmed', 4, 13), ('total_deaths', 5, 12), ('total_recovered', 6, 14)
)
SELECT
    extracted_timestamp,
    measure,
    last(counts[global_position] ORDER BY message_id) AS stated_global,
    sum(coalesce(counts[country_position], 0))::BIGINT AS country_sum,
    count(*) AS country_count
FROM standing_records, measures
WHERE country_code <> 'Global'
GROUP BY extracted_timestamp, measure
HAVING stated_global <> country_sum
