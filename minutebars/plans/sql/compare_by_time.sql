-- include: _top_two
, d AS (SELECT stock_symbol, date, avg("close") AS avg_close FROM history GROUP BY 1, 2)
SELECT CAST(d.date AS TIMESTAMP) AS label, any_value(pair.a) AS left_symbol, any_value(pair.b) AS right_symbol,
       max(d.avg_close) FILTER (WHERE d.stock_symbol = pair.a) AS left_value,
       max(d.avg_close) FILTER (WHERE d.stock_symbol = pair.b) AS right_value
FROM d, pair WHERE d.stock_symbol IN (pair.a, pair.b)
GROUP BY d.date
