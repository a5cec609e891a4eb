-- Long-gap cohort (targets and donor province, all sources) and short-gap cohort.
-- include: panel
-- include: coded_history
-- include: donor_history
SELECT r.*, CASE WHEN province = '海川' THEN 1 ELSE 0 END AS is_target, 'long' AS cohort
FROM (SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product,
             pack_id, units, sales FROM panel
      UNION ALL SELECT * FROM coded_history
      UNION ALL SELECT * FROM donor_history) r
WHERE pack_id IN (SELECT pack_id FROM market_packs) AND province IN ('海川', '京原')
UNION ALL
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product,
       pack_id, units, sales, CASE WHEN city = '穗阳' THEN 1 ELSE 0 END, 'short'
FROM panel
WHERE city = '穗阳' OR province IS DISTINCT FROM '海川'
