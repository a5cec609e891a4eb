-- Every facility against every month since its first report; runs of silent months are told apart by their distance to a running number.
-- include: panel
-- include: calendar
-- include: silent_months
SELECT g.facility_id, g.province, g.city, min(g.month) AS gap_start, max(g.month) AS gap_end, CAST(count(*) AS INT) AS n_months,
       max(g.month) = '202009' AS is_open,
       bool_and(NOT EXISTS (SELECT 1 FROM panel p WHERE p.province IS NOT DISTINCT FROM g.province
                            AND p.city IS NOT DISTINCT FROM g.city AND p.month = g.month)) AS city_silent,
       (SELECT sum(p.sales) FROM panel p JOIN calendar c ON c.month = p.month
        WHERE p.facility_id = g.facility_id AND c.n = min(g.n) - 1) AS last_sales
FROM (SELECT *, n - row_number() OVER (PARTITION BY facility_id ORDER BY n) AS run FROM silent_months) g
GROUP BY g.facility_id, g.province, g.city, g.run
