-- include: crosswalk
-- include: products
SELECT k.year, k.month, k.quarter, '南岭' AS province, '穗阳' AS city, c.district, c.facility_id,
       p.atc4, p.nfc, p.molecule, p.product, k.pack_id, k.units, k.sales
FROM (SELECT *, CASE WHEN pp LIKE '31207%' THEN '52814' || right(pp, 2)
                     WHEN pp LIKE '08350%' THEN '61093' || right(pp, 2) ELSE pp END AS pack_id
      FROM (SELECT *, CASE WHEN length(raw_code) < 7 THEN lpad(raw_code, 7, '0') ELSE raw_code END AS pp
            FROM (SELECT DISTINCT substr(m, 1, 4) AS year, substr(m, 1, 6) AS month,
                         CASE WHEN substr(m, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
                              THEN substr(m, 1, 4) || 'Q' || CAST((CAST(substr(m, 5, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
                              ELSE substr(m, 1, 4) END AS quarter,
                         trim(name) AS name, pfc AS raw_code, unit AS units, value AS sales
                  FROM (SELECT *, regexp_replace(sale_date, '\.0$', '') AS m FROM city_feed) f) d
            WHERE raw_code IS NOT NULL AND year IN ('2018', '2019', '2020') AND quarter <> '2020Q4') x) k
JOIN crosswalk c ON c.province = '南岭' AND c.city = '穗阳' AND c.name = k.name
LEFT JOIN products p ON p.pack_id = k.pack_id
WHERE k.units > 0 AND k.sales > 0
