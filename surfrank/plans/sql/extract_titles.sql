-- First title of each dump line; null without a title tag.
WITH lines AS (
  SELECT line_id, dump_file, loaded_at, value,
         CASE WHEN regexp_matches(value, '(?s)<title>(.*?)</title>')
              THEN regexp_replace(regexp_replace(regexp_extract(value, '(?s)<title>(.*?)</title>', 1), '</?title>', '', 'g'),
                                  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS page
  FROM dump_lines
), kept AS (
  SELECT * FROM lines WHERE coalesce(page, '') <> ''
)
SELECT line_id, page FROM lines
