-- Titles carried by several lines.
WITH lines AS (
  SELECT line_id, dump_file, loaded_at, value,
         CASE WHEN regexp_matches(value, '(?s)<title>(.*?)</title>')
              THEN regexp_replace(regexp_replace(regexp_extract(value, '(?s)<title>(.*?)</title>', 1), '</?title>', '', 'g'),
                                  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS page
  FROM dump_lines
), kept AS (
  SELECT * FROM lines WHERE coalesce(page, '') <> ''
)
SELECT page, count(*) AS lines, count(DISTINCT value) AS distinct_values, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM kept GROUP BY page HAVING count(*) >= 2
