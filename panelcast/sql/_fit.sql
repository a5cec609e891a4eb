-- include: grid
SELECT month, segment, pack_id, avg(sales) / nullif(avg(size), 0) AS slope
FROM grid GROUP BY month, segment, pack_id
