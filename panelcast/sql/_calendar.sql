SELECT CAST(y * 100 + m AS VARCHAR) AS month, y * 12 + m AS n
FROM range(2018, 2021) a(y), range(1, 13) b(m) WHERE y * 100 + m <= 202009
