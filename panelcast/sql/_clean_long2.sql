-- include: joined_long2
-- include: stats_long2
SELECT j.*, CASE WHEN j.gc > s.p90 THEN s.iq_mean ELSE j.gc END AS growth
FROM joined_long2 j, stats_long2 s
