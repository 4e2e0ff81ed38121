-- include: _history
SELECT stock_symbol, date, CAST(sum(volume) AS BIGINT) AS total_volume FROM history GROUP BY ALL
