-- include: _history
SELECT stock_symbol, "timestamp", volume,
       CAST(coalesce(sum(volume) OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS cum_volume
FROM history
