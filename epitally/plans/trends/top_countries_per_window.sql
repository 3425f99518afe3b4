-- needs: standing_reports
WITH totals AS (
    SELECT country_code, period_start, sum(coalesce(new_confirmed, 0))::BIGINT AS cases
    FROM standing_reports
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY period_start ORDER BY cases DESC, country_code) AS place,
        cases / nullif(sum(cases) OVER (PARTITION BY period_start), 0) * 100 AS share_percent
    FROM totals
)
SELECT
    this.period_start AS window_start,
    this.place::INT AS place,
    this.country_code,
    this.cases AS total_cases,
    this.share_percent,
    earlier.place::INT AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.country_code = this.country_code
    AND earlier.period_start = this.period_start - INTERVAL 30 DAYS
WHERE this.place <= 10
