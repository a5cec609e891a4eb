SELECT d.pack_id, m.corp_desc, m.mnf_type_desc, m.atc4_code AS atc4, m.molecule_desc AS molecule,
       m.prd_desc AS product, m.pck_desc AS pack_desc, d.pack_size, d.dose
FROM (SELECT DISTINCT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id,
             pack_size, dose FROM pack_dosage) d
LEFT JOIN (SELECT *, CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pid
           FROM pack_master) m ON m.pid = d.pack_id
WHERE length(d.pack_id) = 7
