-- include: donor_sales
SELECT * FROM donor_sales
