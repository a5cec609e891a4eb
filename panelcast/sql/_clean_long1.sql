-- include: joined_long1
-- include: stats_long1
SELECT j.*, CASE WHEN j.gc > s.p90 THEN s.iq_mean ELSE j.gc END AS growth
FROM joined_long1 j, stats_long1 s
