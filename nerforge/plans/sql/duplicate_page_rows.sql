-- page_ids stored in two or more rows, and whether all those rows agree in every column.
SELECT page_id, count(*) AS copies,
       count(DISTINCT (title, ns, revision_id, rev_ts, body)) = 1 AS identical
FROM wiki_pages
GROUP BY page_id
HAVING count(*) >= 2
