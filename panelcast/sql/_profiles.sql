-- include: cohorts
SELECT f.cohort, f.facility_id, f.is_target, pm.month, coalesce(s.sales, 0) AS sales
FROM (SELECT cohort, facility_id, max(is_target) AS is_target FROM cohorts
      WHERE (cohort = 'long' AND month BETWEEN '201701' AND '201803')
         OR (cohort = 'short' AND month BETWEEN '201801' AND '202009')
      GROUP BY cohort, facility_id) f
JOIN (SELECT DISTINCT cohort, month FROM cohorts
      WHERE (cohort = 'long' AND month BETWEEN '201701' AND '201803')
         OR (cohort = 'short' AND month BETWEEN '201801' AND '202009')) pm ON pm.cohort = f.cohort
LEFT JOIN (SELECT cohort, facility_id, month, sum(sales) AS sales FROM cohorts
           GROUP BY cohort, facility_id, month) s
       ON s.cohort = f.cohort AND s.facility_id = f.facility_id AND s.month = pm.month
