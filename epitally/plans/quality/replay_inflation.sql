-- needs: continent_records, standing_records
SELECT
    r.continent,
    r.week_start AS window_start,
    count(*) AS message_count,
    count(s.message_id) AS standing_count,
    coalesce(sum(r.country_new_confirmed), 0)::BIGINT AS raw_cases,
    coalesce(sum(s.country_new_confirmed), 0)::BIGINT AS standing_cases,
    (raw_cases - standing_cases) / nullif(standing_cases, 0) * 100 AS inflation_percent
FROM continent_records AS r
LEFT JOIN standing_records AS s ON s.message_id = r.message_id
WHERE r.country_code IS NOT NULL
GROUP BY r.continent, r.week_start
