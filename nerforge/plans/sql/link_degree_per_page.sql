-- Per IRI that is a subject or object of an accepted link line: accepted lines with it as
-- subject, its distinct objects, and the distinct subjects linking to it.
WITH stripped AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM link_lines
), links AS (
    SELECT replace(replace(f[1], '<', ''), '>', '') AS subject,
           replace(replace(f[3], '<', ''), '>', '') AS object
    FROM (SELECT line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f FROM stripped)
    WHERE NOT starts_with(line, '#') AND s <> '' AND len(f) = 4 AND f[1] <> ''
), iris AS (
    SELECT subject AS iri FROM links UNION SELECT object FROM links
)
SELECT i.iri,
       (SELECT count(*) FROM links l WHERE l.subject = i.iri) AS out_links,
       (SELECT count(DISTINCT l.object) FROM links l WHERE l.subject = i.iri) AS out_targets,
       (SELECT count(DISTINCT l.subject) FROM links l WHERE l.object = i.iri) AS in_pages
FROM iris i
