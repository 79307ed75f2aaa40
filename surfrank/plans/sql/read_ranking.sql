-- Typed rows of published rankings.
WITH parsed AS (
  SELECT ranking_line_id, run_id, list_filter(string_split(value, chr(9)), lambda x: x <> '') AS f FROM ranking_lines
), ranking AS (
  SELECT run_id, f[2] AS page, arg_min(TRY_CAST(f[1] AS DOUBLE), ranking_line_id) AS rank
  FROM parsed
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[1] AS DOUBLE))
  GROUP BY run_id, f[2]
)
SELECT run_id, page, rank FROM ranking
