-- include: resolved_sales
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product,
       pack_id, units, sales
FROM resolved_sales
WHERE folder = 'history'
