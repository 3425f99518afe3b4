-- needs: archived_reports
WITH calendar AS (
    SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS silent
    FROM archived_reports
), missing AS (
    SELECT country_code, silent FROM country_registry, calendar
    EXCEPT
    SELECT country_code, report_day FROM archived_reports
), islands AS (
    SELECT
        *,
        silent - (row_number() OVER (PARTITION BY country_code ORDER BY silent))::INT AS island
    FROM missing
)
SELECT country_code, min(silent) AS gap_start, max(silent) AS gap_end, count(*)::INT AS gap_days
FROM islands
GROUP BY country_code, island
