-- include: market_sales
-- include: dims
SELECT 'CHC' AS channel, market, province, city, quarter, pack_id, corp_desc, atc4, molecule, product, pack_desc,
       measurement, amount
FROM (SELECT g.market, g.province, g.city, g.quarter, g.pack_id, d.corp_desc, d.atc4, d.molecule, d.product,
             d.pack_desc, round_even(g.sales, 2) AS v1, round_even(g.units * d.pack_size, 0) AS v2,
             round_even(g.units * d.pack_size / nullif(d.dose, 0), 0) AS v3
      FROM (SELECT province, city, market, quarter, pack_id, coalesce(sum(sales), 0) AS sales,
                   coalesce(sum(units), 0) AS units
            FROM market_sales GROUP BY province, city, market, quarter, pack_id) g
      JOIN dims d ON d.pack_id = g.pack_id
      WHERE d.corp_desc IS NOT NULL) x
UNPIVOT INCLUDE NULLS (amount FOR measurement IN (v1 AS 'Value(RMB)', v2 AS 'Volume(Dosage unit)', v3 AS 'T day'))
