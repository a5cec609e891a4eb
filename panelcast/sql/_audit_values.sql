SELECT m.market, a.pack_id, a.quarter, CAST(sum(a.value) AS DOUBLE) AS value
FROM (SELECT CASE WHEN length(pack_id) < 7 THEN lpad(pack_id, 7, '0') ELSE pack_id END AS pack_id,
             upper(substr(name, 7)) AS quarter, value
      FROM (UNPIVOT (SELECT pack_id, COLUMNS('value_.*') FROM audit_quarters) ON COLUMNS('value_.*') INTO NAME name VALUE value) u) a
JOIN (SELECT DISTINCT pack_id, market FROM market_packs) m ON m.pack_id = a.pack_id
WHERE a.quarter BETWEEN '2018Q1' AND '2020Q3'
GROUP BY m.market, a.pack_id, a.quarter
