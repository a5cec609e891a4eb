-- include: cohorts
SELECT year, month, quarter, province, city, district, facility_id, atc4, nfc, molecule, product, pack_id, units, sales FROM cohorts WHERE cohort = 'long' AND is_target = 1 AND month BETWEEN '201704' AND '201712'
