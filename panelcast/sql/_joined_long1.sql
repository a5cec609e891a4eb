-- include: base_long1
-- include: growth
SELECT b.*, CASE WHEN coalesce(g.growth, 1) > 3 THEN 3 ELSE coalesce(g.growth, 1) END AS gc
FROM base_long1 b
LEFT JOIN growth g ON g.cohort = 'long' AND g.target_id = b.facility_id
                  AND g.molecule IS NOT DISTINCT FROM b.molecule AND g.month = b.month
