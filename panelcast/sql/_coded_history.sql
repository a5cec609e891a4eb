-- include: master
-- include: products
SELECT f.year, f.month, f.quarter, '海川' AS province, '海川' AS city, m.district,
       f.facility_code AS facility_id, p.atc4, p.nfc, p.molecule, p.product,
       CASE WHEN f.pp LIKE '31207%' THEN '52814' || right(f.pp, 2)
            WHEN f.pp LIKE '08350%' THEN '61093' || right(f.pp, 2) ELSE f.pp END AS pack_id,
       f.unit AS units, f.value AS sales
FROM (SELECT *, CASE WHEN length(pfc) < 7 THEN lpad(pfc, 7, '0') ELSE pfc END AS pp
      FROM (SELECT DISTINCT substr(m, 1, 4) AS year, substr(m, 1, 6) AS month,
                   CASE WHEN substr(m, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
                        THEN substr(m, 1, 4) || 'Q' || CAST((CAST(substr(m, 5, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
                        ELSE substr(m, 1, 4) END AS quarter,
                   facility_code, pfc, unit, value
            FROM (SELECT *, regexp_replace(sale_month, '\.0$', '') AS m FROM coded_feed) c
            WHERE facility_code IS DISTINCT FROM '#N/A') d) f
LEFT JOIN master m ON m.facility_id = f.facility_code
LEFT JOIN products p ON p.pack_id = f.pp
WHERE f.unit > 0 AND f.value > 0
