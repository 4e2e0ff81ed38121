-- include: _history
, r AS (SELECT stock_symbol, "timestamp",
               lag("timestamp") OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp") AS prev_timestamp,
               lag("close") OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp") AS prev_close, "close"
        FROM history)
SELECT *, "close" / prev_close - 1 AS ret FROM r
WHERE prev_close <> 0 AND abs("close" / prev_close - 1) > 0.05
