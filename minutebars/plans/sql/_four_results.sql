-- include: _history
, stacked AS (
    SELECT 'daily_avg' AS result, stock_symbol, CAST(date AS TIMESTAMP) AS label, avg("close") AS value
    FROM history GROUP BY stock_symbol, date
    UNION ALL
    SELECT 'hourly_max', stock_symbol, date_trunc('hour', "timestamp"), max(high)
    FROM history GROUP BY stock_symbol, date_trunc('hour', "timestamp")
    UNION ALL
    SELECT 'daily_volume', stock_symbol, CAST(date AS TIMESTAMP), CAST(sum(volume) AS DOUBLE)
    FROM history GROUP BY stock_symbol, date
    UNION ALL
    SELECT 'moving_avg_close', stock_symbol, "timestamp",
           avg("close") OVER (PARTITION BY stock_symbol ORDER BY "timestamp"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    FROM history
)
