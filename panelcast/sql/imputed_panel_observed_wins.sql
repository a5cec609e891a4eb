-- include: panel
-- include: long_gap
-- include: short_gap
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales, is_imputed FROM panel
UNION ALL
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales, is_imputed FROM (SELECT * FROM long_gap UNION ALL SELECT * FROM short_gap) i
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.month = i.month AND p.facility_id = i.facility_id
                  AND p.pack_id = i.pack_id)
