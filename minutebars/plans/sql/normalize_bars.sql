-- include: _history
SELECT stock_symbol, ts AS "timestamp", "open", high, low, "close", volume, fetched_at,
       CAST(ts AS DATE) AS date, date_trunc('hour', ts) AS hour
FROM clean
