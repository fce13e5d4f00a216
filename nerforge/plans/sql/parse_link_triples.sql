-- Accepted lines of the link dump as triples: not a comment, not blank, and exactly four
-- white-space separated fields once trailing white space is removed; '<' and '>' dropped.
WITH stripped AS (
    SELECT line_no, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s
    FROM link_lines
), fields AS (
    SELECT line_no, line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f
    FROM stripped
)
SELECT line_no,
       replace(replace(f[1], '<', ''), '>', '') AS subject,
       replace(replace(f[2], '<', ''), '>', '') AS predicate,
       replace(replace(f[3], '<', ''), '>', '') AS object
FROM fields
WHERE NOT starts_with(line, '#') AND s <> '' AND len(f) = 4 AND f[1] <> ''
