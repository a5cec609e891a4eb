-- include: rolled_short1
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, sum(units) AS units, sum(sales) AS sales, 1 AS is_imputed FROM rolled_short1
GROUP BY year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id
HAVING sum(units) > 0 AND sum(sales) > 0
