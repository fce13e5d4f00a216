-- The page table after the edit feed: per page_id the version with the greatest
-- (rev_ts, revision_id) among dump rows and edits wins; a winning delete removes the page.
WITH versions AS (
    SELECT page_id, title, ns, revision_id, rev_ts, body, 'dump' AS op FROM wiki_pages
    UNION ALL
    SELECT page_id, title, ns, revision_id, rev_ts, body, op FROM page_edits
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, revision_id DESC) AS r
    FROM versions
)
SELECT page_id, title, ns, revision_id, rev_ts, body FROM ranked WHERE r = 1 AND op <> 'delete'
