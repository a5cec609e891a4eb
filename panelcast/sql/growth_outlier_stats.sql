-- include: stats_long1
-- include: stats_long2
-- include: stats_long3
-- include: stats_short1
SELECT * FROM stats_long1 UNION ALL SELECT * FROM stats_long2
UNION ALL SELECT * FROM stats_long3 UNION ALL SELECT * FROM stats_short1
