-- include: national_delivery
SELECT w.market, w.quarter, w.pack_id, a.atc4, a.molecule, a.product, a.pack_desc, a.corp_desc,
       w.value, w.volume, w.treatment_days
FROM (SELECT market, quarter, pack_id,
             max(CASE WHEN measurement = 'Value(RMB)' THEN amount END) AS value,
             max(CASE WHEN measurement = 'Volume(Dosage unit)' THEN amount END) AS volume,
             max(CASE WHEN measurement = 'T day' THEN amount END) AS treatment_days
      FROM national_delivery GROUP BY market, quarter, pack_id) w
JOIN (SELECT DISTINCT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id,
             atc4_code AS atc4, molecule_desc AS molecule, prd_desc AS product, pck_desc AS pack_desc, corp_desc
      FROM audit_quarters) a ON a.pack_id = w.pack_id
WHERE a.atc4 IS NOT NULL
