-- needs: message_fields
WITH layouts(topic, area, cases, deaths, rate) AS (
    VALUES
        ('continent_metrics', 'continent', 'continent_new_cases', 'continent_new_deaths',
            'avg_death_rate'),
        ('weekly_metrics', 'country_code', 'weekly_new_cases', 'weekly_new_deaths',
            'weekly_death_rate'),
        ('top_countries_metrics', 'country_code', 'total_cases', 'total_deaths',
            'average_death_rate')
)
SELECT
    topic AS table_name,
    texts[layouts.area] AS area,
    times['window_start'] AS window_start,
    times['window_end'] AS window_end,
    counts[cases] AS new_cases,
    counts[deaths] AS new_deaths,
    doubles[rate] AS death_rate,
    CASE WHEN topic = 'weekly_metrics' THEN doubles['weekly_growth_rate'] END AS growth_rate
FROM message_fields
JOIN layouts USING (topic)
WHERE (clashes[layouts.area] OR topic <> 'continent_metrics' AND clashes['country_name'])
    IS NOT TRUE
