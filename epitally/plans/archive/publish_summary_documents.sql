-- Patching the empty object drops the keys whose values are null.
-- needs: standing_reports
SELECT
    report_time,
    count(*) AS country_count,
    '{"Global":' || json_merge_patch('{}', json_object(
        'NewConfirmed', sum(new_confirmed)::BIGINT, 'TotalConfirmed', sum(total_confirmed)::BIGINT,
        'NewDeaths', sum(new_deaths)::BIGINT, 'TotalDeaths', sum(total_deaths)::BIGINT,
        'NewRecovered', sum(new_recovered)::BIGINT, 'TotalRecovered', sum(total_recovered)::BIGINT,
        'Date', strftime(report_time, '%Y-%m-%dT%H:%M:%SZ')
    )) || ',"Countries":[' || string_agg(json_merge_patch('{}', json_object(
        'Country', country_name, 'CountryCode', country_code,
        'Slug', replace(lower(country_name), ' ', '-'),
        'NewConfirmed', new_confirmed, 'TotalConfirmed', total_confirmed,
        'NewDeaths', new_deaths, 'TotalDeaths', total_deaths,
        'NewRecovered', new_recovered, 'TotalRecovered', total_recovered,
        'Date', strftime(report_time, '%Y-%m-%dT%H:%M:%SZ')
    )), ',' ORDER BY country_code) || ']}' AS document
FROM standing_reports
WHERE country_code <> 'Global'
GROUP BY report_time
