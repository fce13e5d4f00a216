-- One row per distinct edit_id of the feed, as delivered.
SELECT DISTINCT edit_id, page_id, revision_id, rev_ts, arrival_ts, op FROM page_edits
