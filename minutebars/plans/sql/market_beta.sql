-- include: _history
, c AS (SELECT stock_symbol, date,
               arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS "close"
        FROM history GROUP BY stock_symbol, date),
p AS (SELECT *, lag("close") OVER (PARTITION BY stock_symbol ORDER BY date) AS prev_close FROM c),
r AS (SELECT stock_symbol, date, "close" / prev_close - 1 AS ret FROM p WHERE prev_close <> 0 AND "close" IS NOT NULL),
m AS (SELECT *, avg(ret) OVER (PARTITION BY date) AS market FROM r)
SELECT stock_symbol, count(*) AS days, avg(ret) AS mean_ret, avg(market) AS mean_market_ret,
       CASE WHEN count(*) >= 3 AND min(market) < max(market) THEN regr_slope(ret, market) END AS beta
FROM m GROUP BY stock_symbol
