-- (entity, class) per accepted type line whose object contains 'dbpedia' and whose class,
-- the text after the object's last '/', is Person, Organisation or Place. A bag.
WITH stripped AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM type_lines
), triples AS (
    SELECT replace(replace(f[1], '<', ''), '>', '') AS subject,
           replace(replace(f[3], '<', ''), '>', '') AS object
    FROM (SELECT line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f FROM stripped)
    WHERE NOT starts_with(line, '#') AND s <> '' AND len(f) = 4 AND f[1] <> ''
)
SELECT subject AS entity, regexp_extract(object, '^.+/(.+)$', 1) AS entity_class
FROM triples
WHERE contains(object, 'dbpedia')
  AND regexp_extract(object, '^.+/(.+)$', 1) IN ('Person', 'Organisation', 'Place')
