-- include: rolled_long1
-- include: rolled_short1
SELECT * FROM rolled_long1 UNION ALL SELECT * FROM rolled_short1
