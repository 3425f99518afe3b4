-- needs: stored_fields
WITH layouts(folder, names) AS (
    VALUES
        ('global_metrics', [
            'global_new_confirmed', 'global_new_deaths', 'global_new_recovered',
            'global_total_confirmed', 'global_total_deaths', 'global_total_recovered',
            'extracted_timestamp'
        ]),
        ('country_metrics', [
            'country_code', 'country_name', 'country_new_deaths', 'country_new_confirmed',
            'country_new_recovered', 'death_rate', 'recovery_rate', 'extracted_timestamp'
        ]),
        ('continent_metrics', [
            'continent', 'continent_new_cases', 'continent_new_deaths', 'continent_new_recovered',
            'avg_death_rate', 'avg_recovery_rate', 'window_start', 'window_end'
        ]),
        ('weekly_metrics', [
            'country_code', 'country_name', 'weekly_death_rate', 'weekly_new_cases',
            'weekly_new_deaths', 'window_start', 'window_end', 'weekly_growth_rate'
        ]),
        ('top_countries_metrics', [
            'country_name', 'country_code', 'average_death_rate', 'monthly_avg_cases',
            'monthly_avg_deaths', 'total_cases', 'total_deaths', 'window_start', 'window_end'
        ])
), stored_columns AS (
    SELECT folder, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS i
    FROM layouts
)
SELECT
    folder AS table_name,
    column_name,
    i AS column_position,
    count(line_id) AS row_count,
    count(*) FILTER (CASE
        WHEN column_name IN ('country_code', 'country_name', 'continent') THEN texts[i] IS NOT NULL
        WHEN regexp_matches(column_name, 'window|timestamp') THEN times[i] IS NOT NULL
        WHEN column_name IN ('death_rate', 'recovery_rate') THEN decimals[i] IS NOT NULL
        WHEN regexp_matches(column_name, 'rate|avg') THEN doubles[i] IS NOT NULL
        ELSE counts[i] IS NOT NULL
    END) AS filled_count
FROM stored_columns
LEFT JOIN stored_fields USING (folder)
GROUP BY folder, column_name, i
