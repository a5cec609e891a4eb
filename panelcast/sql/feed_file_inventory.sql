SELECT a.source_file, split_part(a.source_file, '/', 1) AS folder, a.n_rows, a.first_received,
       a.last_received, a.first_month, a.last_month, a.n_rows - d.n_distinct AS n_exact_copies
FROM (SELECT source_file, count(*) AS n_rows, min(received_at) AS first_received,
             max(received_at) AS last_received,
             min(regexp_replace(month, '\.0$', '')) AS first_month,
             max(regexp_replace(month, '\.0$', '')) AS last_month
      FROM sales_feed GROUP BY source_file) a
JOIN (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM sales_feed) s
      GROUP BY source_file) d ON d.source_file = a.source_file
