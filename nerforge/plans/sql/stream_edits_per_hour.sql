-- Distinct changes and distinct pages per one-hour UTC window of event time and operation.
SELECT time_bucket(INTERVAL 1 HOUR, CAST(rev_ts AS TIMESTAMP)) AS window_start, op,
       count(DISTINCT edit_id) AS changes, count(DISTINCT page_id) AS pages
FROM page_edits
GROUP BY 1, 2
