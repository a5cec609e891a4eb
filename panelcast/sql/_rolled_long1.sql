-- include: clean_long1
SELECT CAST(CAST(substr(month, 1, 4) AS INTEGER) + 1 AS VARCHAR) AS year,
       CAST(CAST(substr(month, 1, 4) AS INTEGER) + 1 AS VARCHAR) || substr(month, 5, 2) AS month,
       CASE WHEN substr(month, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
            THEN CAST(CAST(substr(month, 1, 4) AS INTEGER) + 1 AS VARCHAR) || 'Q'
                 || CAST((CAST(substr(month, 5, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
            ELSE CAST(CAST(substr(month, 1, 4) AS INTEGER) + 1 AS VARCHAR) END AS quarter,
       province, city, district, facility_id, atc4, nfc, molecule, product, pack_id,
       units * growth AS units, sales * growth AS sales, 1 AS is_imputed
FROM clean_long1
