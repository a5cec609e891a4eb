-- include: panel
-- include: long_gap
-- include: short_gap
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales, is_imputed FROM panel
UNION ALL SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales, is_imputed FROM long_gap
UNION ALL SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales, is_imputed FROM short_gap
