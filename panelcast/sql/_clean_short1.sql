-- include: joined_short1
-- include: stats_short1
SELECT j.*, CASE WHEN j.gc > s.p90 THEN s.iq_mean ELSE j.gc END AS growth
FROM joined_short1 j, stats_short1 s
