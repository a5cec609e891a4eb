-- include: cohorts
-- include: rolled_long1
-- include: rolled_long2
-- include: rolled_long3
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, sum(units) AS units, sum(sales) AS sales, is_imputed FROM (
  SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales, 0 AS is_imputed FROM cohorts WHERE cohort = 'long' AND is_target = 1 AND quarter = '2018Q1'
  UNION ALL SELECT * FROM rolled_long1 UNION ALL SELECT * FROM rolled_long2
  UNION ALL SELECT * FROM rolled_long3) r
GROUP BY year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, is_imputed
HAVING sum(units) > 0 AND sum(sales) > 0
