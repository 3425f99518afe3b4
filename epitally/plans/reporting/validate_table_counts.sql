SELECT table_name, count(line_id) AS record_count
FROM (
    VALUES
        ('global_metrics', 'Global Metrics'),
        ('country_metrics', 'Country Metrics'),
        ('top_countries_metrics', 'Top Countries Metrics'),
        ('weekly_metrics', 'Weekly Metrics'),
        ('continent_metrics', 'Continent Metrics')
) AS titles(folder, table_name)
LEFT JOIN landed_lines USING (folder)
GROUP BY table_name
