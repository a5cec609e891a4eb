-- include: grid
SELECT month, segment, pack_id, avg(sales) / nullif(avg(CASE WHEN is_sampled THEN size END), 0) AS slope
FROM grid GROUP BY month, segment, pack_id
