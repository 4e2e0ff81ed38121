-- include: _history
, c AS (SELECT stock_symbol, date,
               arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS "close"
        FROM history GROUP BY stock_symbol, date),
r AS (SELECT stock_symbol, date,
             CASE WHEN lag("close") OVER w <> 0 THEN "close" / lag("close") OVER w - 1 END AS ret
      FROM c WINDOW w AS (PARTITION BY stock_symbol ORDER BY date)),
n AS (SELECT * FROM r WHERE ret IS NOT NULL)
SELECT a.stock_symbol AS symbol_a, b.stock_symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN count(*) >= 3 AND var_samp(a.ret) > 0 AND var_samp(b.ret) > 0 THEN corr(a.ret, b.ret) END AS correlation
FROM n a JOIN n b ON a.date = b.date AND a.stock_symbol < b.stock_symbol
GROUP BY 1, 2
