-- needs: standing_reports
WITH weeks AS (
    SELECT country_code, week_start, sum(coalesce(new_confirmed, 0))::BIGINT AS cases
    FROM standing_reports
    GROUP BY ALL
)
SELECT
    this.country_code,
    this.week_start AS window_start,
    this.cases AS weekly_cases,
    earlier.cases AS previous_cases,
    CASE WHEN earlier.cases > 0 THEN (this.cases - earlier.cases) / earlier.cases * 100 END
        AS change_percent
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.country_code = this.country_code
    AND earlier.week_start = this.week_start - INTERVAL 7 DAYS
