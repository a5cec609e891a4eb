-- include: expanded
SELECT q.p90, count(*) AS n_rows, sum(CASE WHEN e.slope > q.p90 THEN 1 ELSE 0 END) AS n_capped
FROM expanded e, (SELECT quantile_cont(slope, 0.9) AS p90 FROM expanded) q
GROUP BY q.p90
