SELECT * FROM (
  SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id,
         CASE WHEN length(corp_id) < 4 THEN lpad(corp_id, 4, '0') ELSE corp_id END AS corp_id,
         corp_desc, atc4_code AS atc4, nfc123_code AS nfc, prd_desc AS product,
         rtrim(pck_desc) AS pack_desc, molecule_desc AS molecule, 'current' AS source
  FROM pack_master)
UNION ALL
SELECT l.pack_id, l.corp_id, l.corp_desc, l.atc4, l.nfc, l.product, l.pack_desc, c.molecule, 'legacy'
FROM (SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id,
             CASE WHEN length(corp_id) < 4 THEN lpad(corp_id, 4, '0') ELSE corp_id END AS corp_id,
             corp_desc, atc4_code AS atc4, nfc123_code AS nfc, prd_desc AS product,
             rtrim(pck_desc) AS pack_desc
      FROM pack_legacy) l
LEFT JOIN (SELECT pack_id, string_agg(molecule_desc, '+' ORDER BY molecule_desc) AS molecule
           FROM (SELECT DISTINCT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id,
                        molecule_id, molecule_desc FROM pack_molecules) d
           GROUP BY pack_id) c ON c.pack_id = l.pack_id
WHERE l.pack_id NOT IN (SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END
                        FROM pack_master)
