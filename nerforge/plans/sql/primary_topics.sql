-- Accepted topic lines whose raw text contains 'isPrimaryTopicOf': (subject, object).
WITH stripped AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM topic_lines
)
SELECT replace(replace(f[1], '<', ''), '>', '') AS iri,
       replace(replace(f[3], '<', ''), '>', '') AS page_url
FROM (SELECT line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f FROM stripped)
WHERE NOT starts_with(line, '#') AND s <> '' AND len(f) = 4 AND f[1] <> ''
  AND contains(line, 'isPrimaryTopicOf')
