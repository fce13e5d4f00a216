-- Bag union of typed entities and redirect aliases, each alias with the classes of its
-- target (one hop): one alias row per redirect line and matching entity row.
WITH type_stripped AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM type_lines
), types AS (
    SELECT replace(replace(f[1], '<', ''), '>', '') AS subject,
           replace(replace(f[3], '<', ''), '>', '') AS object
    FROM (SELECT line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f FROM type_stripped)
    WHERE NOT starts_with(line, '#') AND s <> '' AND len(f) = 4 AND f[1] <> ''
), entities AS (
    SELECT subject AS entity, regexp_extract(object, '^.+/(.+)$', 1) AS entity_class
    FROM types
    WHERE contains(object, 'dbpedia')
      AND regexp_extract(object, '^.+/(.+)$', 1) IN ('Person', 'Organisation', 'Place')
), redirect_stripped AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM redirect_lines
), redirects AS (
    SELECT replace(replace(f[1], '<', ''), '>', '') AS alias,
           replace(replace(f[3], '<', ''), '>', '') AS target
    FROM (SELECT line, s, string_split_regex(s, '[ \t\n\x0B\f\r]+') AS f FROM redirect_stripped)
    WHERE NOT starts_with(line, '#') AND s <> '' AND len(f) = 4 AND f[1] <> ''
)
SELECT entity, entity_class FROM entities
UNION ALL
SELECT r.alias AS entity, e.entity_class FROM redirects r JOIN entities e ON e.entity = r.target
