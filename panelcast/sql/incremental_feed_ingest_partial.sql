-- A sale arrives with the earliest of its copies; a cell's totals run over its arrival months.
-- include: resolved_arrivals
SELECT arrival_month, month, facility_id, pack_id,
       sum(sum(units)) OVER w AS units, sum(sum(sales)) OVER w AS sales
FROM resolved_arrivals
WHERE pack_id IN (SELECT pack_id FROM market_packs)
GROUP BY arrival_month, month, facility_id, pack_id
WINDOW w AS (PARTITION BY month, facility_id, pack_id ORDER BY arrival_month)
