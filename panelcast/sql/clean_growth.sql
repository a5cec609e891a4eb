-- include: clean_long1
-- include: clean_short1
SELECT month, facility_id, pack_id, molecule, units, sales, growth FROM clean_long1
UNION ALL
SELECT month, facility_id, pack_id, molecule, units, sales, growth FROM clean_short1
