-- needs: standing_reports, global_rollup
WITH fields AS (
    SELECT
        r.report_id,
        [
            g.new_confirmed, g.new_deaths, g.new_recovered,
            g.total_confirmed, g.total_deaths, g.total_recovered
        ]::VARCHAR[]
        || [r.country_code, r.country_name]
        || [
            r.new_deaths, r.new_recovered, r.new_confirmed,
            r.total_deaths, r.total_confirmed, r.total_recovered
        ]::VARCHAR[]
        || [replace(lower(r.country_name), ' ', '-'), strftime(report_time, '%Y-%m-%dT%H:%M:%SZ')]
            AS texts
    FROM standing_reports AS r
    JOIN global_rollup AS g USING (report_time)
    WHERE r.country_code <> 'Global'
)
SELECT
    report_id,
    array_to_string(list_transform(texts, lambda f: coalesce(f, '')), ',') AS feed_line
FROM fields
