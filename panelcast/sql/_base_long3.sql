-- include: rolled_long2
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales FROM rolled_long2 WHERE month BETWEEN '201901' AND '201909'
