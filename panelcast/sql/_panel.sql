-- include: main_feed
-- include: molecule_feed
-- include: city_feed
SELECT c.year, c.month, c.quarter, f.province, f.city, f.district, c.facility_id,
       p.atc4, p.nfc, p.molecule, p.product, c.pack_id, c.units, c.sales, 0 AS is_imputed
FROM (SELECT facility_id, pack_id, month, min(year) AS year, min(quarter) AS quarter,
             sum(units) AS units, sum(sales) AS sales
      FROM (SELECT * FROM main_feed UNION ALL SELECT * FROM molecule_feed UNION ALL SELECT * FROM city_feed) r
      WHERE pack_id IN (SELECT pack_id FROM market_packs)
      GROUP BY facility_id, pack_id, month) c
JOIN (SELECT facility_id, min(province) AS province, min(city) AS city, min(district) AS district
      FROM (SELECT * FROM main_feed UNION ALL SELECT * FROM molecule_feed UNION ALL SELECT * FROM city_feed) r
      WHERE pack_id IN (SELECT pack_id FROM market_packs)
      GROUP BY facility_id) f ON f.facility_id = c.facility_id
JOIN (SELECT pack_id, min(atc4) AS atc4, min(nfc) AS nfc, min(molecule) AS molecule, min(product) AS product
      FROM (SELECT * FROM main_feed UNION ALL SELECT * FROM molecule_feed UNION ALL SELECT * FROM city_feed) r
      WHERE pack_id IN (SELECT pack_id FROM market_packs)
      GROUP BY pack_id) p ON p.pack_id = c.pack_id
