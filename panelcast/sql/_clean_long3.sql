-- include: joined_long3
-- include: stats_long3
SELECT j.*, CASE WHEN j.gc > s.p90 THEN s.iq_mean ELSE j.gc END AS growth
FROM joined_long3 j, stats_long3 s
