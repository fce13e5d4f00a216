-- Page rows with a body that does not start with '#REDIRECT' or '#Redirect' (case-sensitive,
-- no trimming); null bodies are dropped.
SELECT title, body FROM wiki_pages
WHERE body IS NOT NULL AND NOT starts_with(body, '#REDIRECT') AND NOT starts_with(body, '#Redirect')
