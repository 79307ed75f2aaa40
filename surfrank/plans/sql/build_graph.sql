-- Adjacency row of every title.
WITH lines AS (
  SELECT line_id, dump_file, loaded_at, value,
         CASE WHEN regexp_matches(value, '(?s)<title>(.*?)</title>')
              THEN regexp_replace(regexp_replace(regexp_extract(value, '(?s)<title>(.*?)</title>', 1), '</?title>', '', 'g'),
                                  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS page
  FROM dump_lines
), kept AS (
  SELECT * FROM lines WHERE coalesce(page, '') <> ''
), raw AS (
  SELECT line_id, page AS src, regexp_extract_all(value, '(?s)\[\[(.*?)\]\]', 1) AS l FROM kept
), occ AS (
  SELECT line_id, src, unnest(l) AS raw_link, unnest(generate_series(1, len(l))) AS ordinal FROM raw
), norm AS (
  SELECT line_id, CAST(ordinal AS INTEGER) AS ordinal, src,
         split_part(regexp_replace(replace(replace(raw_link, '[', ''), ']', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '|', 1) AS dst
  FROM occ
), links AS (
  SELECT * FROM norm WHERE dst <> '' AND dst <> src
), edges AS (
  SELECT src, dst, count(*) AS occurrences FROM links GROUP BY src, dst
), titles AS (
  SELECT DISTINCT page FROM kept
), nodes AS (
  SELECT page, bool_or(t) AS has_page FROM (
    SELECT page, true AS t FROM titles UNION ALL SELECT dst, false FROM edges) GROUP BY page
), indeg AS (
  SELECT n.page, n.has_page, count(e.src) AS in_degree FROM nodes n LEFT JOIN edges e ON e.dst = n.page GROUP BY n.page, n.has_page
), outdeg AS (
  SELECT t.page, count(e.dst) AS out_degree FROM titles t LEFT JOIN edges e ON e.src = t.page GROUP BY t.page
)
SELECT t.page, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []::VARCHAR[]) AS outlinks, count(e.dst) AS out_degree FROM titles t LEFT JOIN edges e ON e.src = t.page GROUP BY t.page
