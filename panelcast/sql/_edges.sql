-- Every target against every donor of its cohort, ranked (the brute-force search).
-- include: profiles
SELECT * FROM (
  SELECT cohort, target_id, donor_id, distance,
         row_number() OVER (PARTITION BY cohort, target_id ORDER BY distance, donor_id) AS rank
  FROM (SELECT t.cohort, t.facility_id AS target_id, d.facility_id AS donor_id,
               round(sqrt(sum(CASE WHEN sd.s > 0 THEN pow((t.sales - d.sales) / sd.s, 2) ELSE 0 END)), 9)
                 AS distance
        FROM profiles t
        JOIN profiles d ON d.cohort = t.cohort AND d.month = t.month AND d.is_target = 0
        JOIN (SELECT cohort, month, stddev_samp(sales) AS s FROM profiles WHERE is_target = 0
              GROUP BY cohort, month) sd ON sd.cohort = t.cohort AND sd.month = t.month
        WHERE t.is_target = 1
        GROUP BY t.cohort, t.facility_id, d.facility_id) p) r
WHERE rank <= 3
