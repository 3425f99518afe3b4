-- The feed records that have a time, with their continent.
-- needs: feed_records
SELECT feed_records.*, coalesce(continent_map.continent, 'Other') AS continent
FROM feed_records
LEFT JOIN continent_map USING (country_code)
WHERE extracted_timestamp IS NOT NULL
