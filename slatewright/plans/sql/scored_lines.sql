-- Distinct stat lines with their FP in tenths.
SELECT *,
       10 * coalesce(pts, 0)::BIGINT + 12 * coalesce(trb, 0)::BIGINT + 15 * coalesce(ast, 0)::BIGINT
       + 30 * coalesce(blk, 0)::BIGINT + 30 * coalesce(stl, 0)::BIGINT
       - 10 * coalesce(tov, 0)::BIGINT AS tenths
FROM (SELECT DISTINCT * FROM box_scores)
