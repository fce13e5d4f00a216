-- Distinct changes that arrived more than a day after their event time.
SELECT DISTINCT edit_id, page_id, rev_ts, arrival_ts,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(rev_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM page_edits
WHERE epoch_us(arrival_ts) - epoch_us(rev_ts) > CAST(86400 AS BIGINT) * 1000000
