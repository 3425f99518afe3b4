-- needs: feed_records
WITH codes AS (
    SELECT country_code FROM feed_records WHERE country_code IS NOT NULL
    UNION SELECT country_code FROM country_registry
    UNION SELECT country_code FROM continent_map
), coverage AS (
    SELECT
        country_code,
        country_code IN (SELECT country_code FROM country_registry) AS in_registry,
        country_code IN (SELECT country_code FROM continent_map) AS in_map,
        count(message_id) AS record_count,
        coalesce(sum(country_new_confirmed), 0)::BIGINT AS new_cases
    FROM codes
    LEFT JOIN feed_records USING (country_code)
    GROUP BY country_code
)
SELECT * FROM coverage WHERE NOT in_registry OR NOT in_map OR record_count = 0
