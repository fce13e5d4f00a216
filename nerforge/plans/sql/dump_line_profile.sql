-- Per dump: all lines, comment lines ('#' first), blank lines (white space only),
-- accepted four-field triples, the malformed rest, and distinct accepted triples.
WITH all_lines AS (
    SELECT 'type_lines' AS dump, line FROM type_lines
    UNION ALL SELECT 'redirect_lines', line FROM redirect_lines
    UNION ALL SELECT 'link_lines', line FROM link_lines
    UNION ALL SELECT 'topic_lines', line FROM topic_lines
), stripped AS (
    SELECT dump, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM all_lines
), kinds AS (
    SELECT dump, f,
           CASE WHEN starts_with(line, '#') THEN 'comment'
                WHEN s = '' THEN 'blank'
                WHEN len(f) = 4 AND f[1] <> '' THEN 'accepted'
                ELSE 'malformed' END AS kind
    FROM (SELECT dump, line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f FROM stripped)
)
SELECT dump,
       count(*) AS lines,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'blank') AS blanks,
       count(*) FILTER (WHERE kind = 'accepted') AS accepted,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(DISTINCT CASE WHEN kind = 'accepted' THEN
           [replace(replace(f[1], '<', ''), '>', ''),
            replace(replace(f[2], '<', ''), '>', ''),
            replace(replace(f[3], '<', ''), '>', '')] END) AS distinct_triples
FROM kinds
GROUP BY dump
