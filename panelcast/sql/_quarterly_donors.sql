-- include: donor_sales
SELECT quarter, province, city, tier, sum(sales) AS sales FROM donor_sales GROUP BY quarter, province, city, tier
