-- include: market_sales
SELECT * FROM market_sales
