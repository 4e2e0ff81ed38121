-- include: _history
, r AS (SELECT stock_symbol, date, "close",
               lag("close") OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp") AS prev_close
        FROM history),
l AS (SELECT stock_symbol, date,
             CASE WHEN "close" > 0 AND prev_close > 0 THEN ln("close" / prev_close) END AS lr FROM r)
SELECT stock_symbol, date, count(lr) AS n_returns,
       CASE WHEN count(lr) >= 2 THEN stddev_samp(lr) END AS volatility
FROM l GROUP BY stock_symbol, date
