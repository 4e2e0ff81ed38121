-- include: _history
SELECT stock_symbol, "timestamp", "close",
       CAST(count(*) OVER w AS INTEGER) AS window_bars, avg("close") OVER w AS mean_close
FROM history
WINDOW w AS (PARTITION BY stock_symbol ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
