-- Distinct cleaned sales of every folder, resolved and enriched, positive only.
-- include: feed_rows
-- include: crosswalk
-- include: products
SELECT k.folder, k.year, k.month, k.quarter, k.province, k.city, k.district, c.facility_id,
       p.atc4, p.nfc, p.molecule, p.product, k.pack_id, k.units, k.sales, k.received_at
FROM (SELECT *, CASE WHEN pp LIKE '31207%' THEN '52814' || right(pp, 2)
                     WHEN pp LIKE '08350%' THEN '61093' || right(pp, 2) ELSE pp END AS pack_id
      FROM (SELECT *, CASE WHEN length(raw_code) < 7 THEN lpad(raw_code, 7, '0') ELSE raw_code END AS pp
            FROM (SELECT folder, year, month, quarter, province, city, district, name,
                         raw_code, units, sales, min(received_at) AS received_at FROM feed_rows
                  GROUP BY folder, year, month, quarter, province, city, district, name, raw_code, units, sales) d
            WHERE raw_code IS NOT NULL) x) k
JOIN crosswalk c ON c.province = k.province AND c.city = k.city
                AND c.district IS NOT DISTINCT FROM k.district AND c.name = k.name
LEFT JOIN products p ON p.pack_id = k.pack_id
WHERE k.units > 0 AND k.sales > 0
