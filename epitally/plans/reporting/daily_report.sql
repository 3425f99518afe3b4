-- needs: report_latest_global, report_top_countries
WITH items AS (
    SELECT string_agg(
        format(
            '<li>{}: +{:,} new cases</li>', coalesce(country_name, 'None'), country_new_confirmed
        ),
        '' ORDER BY place
    ) AS html
    FROM report_top_countries
)
SELECT
    extracted_timestamp AS report_time,
    '<h2>Daily Update Report</h2><p><strong>Report Date:</strong> '
    || coalesce(strftime(extracted_timestamp, '%Y-%m-%d %H:%M:%S'), 'None')
    || '</p><h3>Global Daily Numbers:</h3><ul><li>New Cases: '
    || coalesce(format('{:,}', global_new_confirmed), 'None')
    || '</li><li>New Deaths: ' || coalesce(format('{:,}', global_new_deaths), 'None')
    || '</li><li>New Recoveries: ' || coalesce(format('{:,}', global_new_recovered), 'None')
    || '</li></ul><h3>Top 3 Countries (New Cases):</h3><ul>'
    || coalesce((SELECT html FROM items), '') || '</ul>' AS html
FROM report_latest_global
