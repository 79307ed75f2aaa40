-- Saved states joined to their inbound sums.
WITH parsed AS (
  SELECT state_line_id, run_id, step, value, list_filter(string_split(value, chr(9)), lambda x: x <> '') AS f FROM state_lines
), valid AS (
  SELECT *, f[1] AS page, TRY_CAST(f[2] AS DOUBLE) AS rank, TRY_CAST(f[3] AS DOUBLE) AS prev_rank,
         CASE WHEN len(f) > 3 THEN f[4:] ELSE []::VARCHAR[] END AS outlinks
  FROM parsed
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[2] AS DOUBLE)) AND isfinite(TRY_CAST(f[3] AS DOUBLE))
), state AS (
  SELECT run_id, step, page,
         arg_min(rank, state_line_id) AS rank, arg_min(prev_rank, state_line_id) AS prev_rank,
         arg_min(outlinks, state_line_id) AS outlinks
  FROM valid GROUP BY run_id, step, page
), keys AS (
  SELECT DISTINCT run_id, step FROM state_lines
), scal AS (
  SELECT run_id, step, count(*) AS n_nodes,
         coalesce(sum(CASE WHEN len(outlinks) = 0 THEN rank END), 0.0) AS mass,
         coalesce(sum(abs(rank - prev_rank)), 0.0) AS delta
  FROM state GROUP BY run_id, step
), shares AS (
  SELECT run_id, step, page AS src, unnest(outlinks) AS dst, rank / len(outlinks) AS unit FROM state WHERE len(outlinks) > 0
)
SELECT coalesce(s.run_id, i.run_id) AS run_id, coalesce(s.step, i.step) AS step, coalesce(s.page, i.page) AS page, coalesce(i.inbound, 0.0) AS inbound, coalesce(s.rank, i.inbound) AS prev_rank, coalesce(s.outlinks, []::VARCHAR[]) AS outlinks FROM state s FULL JOIN (SELECT run_id, step, dst AS page, sum(unit) AS inbound FROM shares GROUP BY run_id, step, dst) i ON s.run_id = i.run_id AND s.step = i.step AND s.page = i.page
