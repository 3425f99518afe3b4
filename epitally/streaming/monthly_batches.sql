-- Each month of arrivals as a micro-batch, with the newest record time known to it.
-- A batch frees state by what the batches before it saw. It drops records by the watermark under
-- which the batch before it freed state.
-- needs: feed_records
WITH seen AS (
    SELECT arrival_month, max(max(extracted_timestamp)) OVER (ORDER BY arrival_month) AS newest
    FROM feed_records
    GROUP BY arrival_month
)
SELECT
    arrival_month,
    lag(newest, 1) OVER (ORDER BY arrival_month) AS newest_for_freeing,
    lag(newest, 2) OVER (ORDER BY arrival_month) AS newest_for_dropping
FROM seen
