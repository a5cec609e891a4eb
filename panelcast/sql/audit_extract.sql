SELECT m.market, a.pack_id, a.atc4, a.molecule, a.product, a.pack_desc, a.corp_desc, a.quarter, a.units, a.value
FROM (
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2018Q1' AS quarter, units_2018q1 AS units, value_2018q1 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2018Q2' AS quarter, units_2018q2 AS units, value_2018q2 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2018Q3' AS quarter, units_2018q3 AS units, value_2018q3 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2018Q4' AS quarter, units_2018q4 AS units, value_2018q4 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2019Q1' AS quarter, units_2019q1 AS units, value_2019q1 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2019Q2' AS quarter, units_2019q2 AS units, value_2019q2 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2019Q3' AS quarter, units_2019q3 AS units, value_2019q3 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2019Q4' AS quarter, units_2019q4 AS units, value_2019q4 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2020Q1' AS quarter, units_2020q1 AS units, value_2020q1 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2020Q2' AS quarter, units_2020q2 AS units, value_2020q2 AS value FROM audit_quarters
  UNION ALL
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id, atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc, '2020Q3' AS quarter, units_2020q3 AS units, value_2020q3 AS value FROM audit_quarters
) a
JOIN (SELECT DISTINCT pack_id, market FROM market_packs) m ON m.pack_id = a.pack_id
WHERE substr(a.quarter, 1, 4) IN ('2018', '2019', '2020')
