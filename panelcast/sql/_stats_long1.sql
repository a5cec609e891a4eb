-- include: joined_long1
SELECT 'long1' AS step, count(*) AS n_rows, quantile_cont(gc, 0.25) AS p25, quantile_cont(gc, 0.75) AS p75,
       quantile_cont(gc, 0.9) AS p90,
       avg(CASE WHEN gc BETWEEN q.p25 AND q.p75 THEN gc END) AS iq_mean,
       sum(CASE WHEN gc > q.p90 THEN 1 ELSE 0 END) AS n_replaced
FROM joined_long1, (SELECT quantile_cont(gc, 0.25) AS p25, quantile_cont(gc, 0.75) AS p75,
                        quantile_cont(gc, 0.9) AS p90 FROM joined_long1) q
