-- include: resolved_arrivals
SELECT a.month, g.age, a.last, coalesce(sum(a.sales) FILTER (WHERE a.arrived <= g.age), 0) AS sales
FROM (SELECT month, sales, 2020 * 12 + 10 - CAST(substr(month, 1, 4) AS INTEGER) * 12 - CAST(substr(month, 5, 2) AS INTEGER) AS last,
             (CAST(substr(coalesce(arrival_month, '000000'), 1, 4) AS INTEGER) - CAST(substr(month, 1, 4) AS INTEGER)) * 12
               + CAST(substr(coalesce(arrival_month, '000000'), 5, 2) AS INTEGER) - CAST(substr(month, 5, 2) AS INTEGER) AS arrived
      FROM resolved_arrivals
      WHERE pack_id IN (SELECT pack_id FROM market_packs) AND substr(month, 5, 2) BETWEEN '01' AND '12') a
JOIN (SELECT unnest(range(0, 40)) AS age) g ON g.age <= a.last
GROUP BY a.month, g.age, a.last
