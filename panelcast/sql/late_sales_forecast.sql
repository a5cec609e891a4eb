-- Every month at every age it had reached by 2020-10, then growth by age, then the product of the growth still to come.
-- include: resolved_arrivals
-- include: panel
-- include: month_ages
SELECT p.month, coalesce(k.sales, 0) AS sales_known,
       coalesce(k.sales, 0) * coalesce((SELECT product(f) FROM (
         SELECT o.age, coalesce(sum(n.sales) / nullif(sum(o.sales), 0), 1) AS f
         FROM month_ages o JOIN month_ages n ON n.month = o.month AND n.age = o.age + 1
         GROUP BY o.age) g WHERE g.age >= k.age), 1) AS sales_est,
       p.sales AS sales_final
FROM (SELECT month, sum(sales) AS sales FROM panel WHERE substr(month, 5, 2) BETWEEN '01' AND '12' GROUP BY month) p
LEFT JOIN month_ages k ON k.month = p.month AND k.age = k.last
