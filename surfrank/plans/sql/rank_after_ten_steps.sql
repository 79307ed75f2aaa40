-- Rank and previous rank of every node after exactly ten steps, no stop test.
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
),
nd AS (
  SELECT n.page, n.has_page, coalesce(o.out_degree, 0) AS od FROM nodes n LEFT JOIN outdeg o USING (page)
), total AS (
  SELECT count(*)::DOUBLE AS n FROM nd
), s0 AS MATERIALIZED (
  SELECT page, od, CASE WHEN has_page THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END AS rank, 0.0::DOUBLE AS prev_rank FROM nd
), s1 AS MATERIALIZED (
  SELECT nd.page, nd.od, (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0) AS rank,
         CASE WHEN nd.has_page THEN 0.15::DOUBLE ELSE coalesce(i.inbound, 0.0) END AS prev_rank
  FROM nd LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s0 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s2 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s1) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s1 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s1 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s3 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s2) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s2 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s2 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s4 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s3) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s3 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s3 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s5 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s4) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s4 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s4 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s6 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s5) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s5 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s5 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s7 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s6) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s6 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s6 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s8 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s7) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s7 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s7 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s9 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s8) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s8 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s8 s ON s.page = e.src GROUP BY e.dst) i USING (page)
),
s10 AS MATERIALIZED (
  SELECT p.page, p.od,
         (1::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0)
           + (SELECT coalesce(sum(rank) FILTER (WHERE od = 0), 0.0) FROM s9) / (SELECT n FROM total) AS rank,
         p.rank AS prev_rank
  FROM s9 p LEFT JOIN (SELECT e.dst AS page, sum(s.rank / s.od) AS inbound FROM edges e JOIN s9 s ON s.page = e.src GROUP BY e.dst) i USING (page)
)
SELECT page, rank, prev_rank FROM s10
