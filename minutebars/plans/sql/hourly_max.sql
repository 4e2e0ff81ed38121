-- include: _history
SELECT stock_symbol, date, date_trunc('hour', "timestamp") AS hour, max(high) AS max_high
FROM history GROUP BY ALL
