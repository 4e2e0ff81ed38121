-- include: _history
SELECT "timestamp", stock_symbol, "close",
       avg("close") OVER (PARTITION BY stock_symbol ORDER BY "timestamp"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_avg_close
FROM history
