-- Every stored page row, as stored.
SELECT title, body FROM wiki_pages
