-- needs: stored_fields, message_fields
WITH versions AS (
    SELECT
        texts[1] AS country_code,
        texts[2] AS country_name,
        times[6] AS window_start,
        times[7] AS window_end,
        counts[4] AS weekly_new_cases,
        counts[5] AS weekly_new_deaths,
        doubles[3] AS weekly_death_rate,
        doubles[8] AS weekly_growth_rate,
        false AS is_change,
        landed_at AS stamp,
        line_id AS id
    FROM stored_fields
    WHERE folder = 'weekly_metrics'
    UNION ALL
    SELECT
        texts['country_code'], texts['country_name'], times['window_start'], times['window_end'],
        counts['weekly_new_cases'], counts['weekly_new_deaths'],
        doubles['weekly_death_rate'], doubles['weekly_growth_rate'],
        true, broker_time, message_id
    FROM message_fields
    WHERE topic = 'weekly_metrics'
)
SELECT
    * EXCLUDE (is_change, stamp, id),
    CASE
        WHEN NOT is_change THEN 'kept'
        WHEN bool_and(is_change) OVER same_key THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM versions
WHERE country_code IS NOT NULL AND country_name IS NOT NULL AND window_start IS NOT NULL
WINDOW same_key AS (PARTITION BY country_code, country_name, window_start)
QUALIFY 1 = row_number() OVER (same_key ORDER BY is_change DESC, stamp DESC, id DESC)
