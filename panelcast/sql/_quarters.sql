SELECT y || 'Q' || q AS quarter, (y - 2018) * 4 + q AS n
FROM range(2018, 2021) a(y), range(1, 5) b(q) WHERE (y, q) <> (2020, 4)
