-- include: _history
SELECT stock_symbol, date, avg("open") AS avg_open, avg(high) AS avg_high, avg(low) AS avg_low,
       avg("close") AS avg_close, CAST(sum(volume) AS BIGINT) AS total_volume
FROM history GROUP BY stock_symbol, date
