-- include: _history
, r AS (SELECT stock_symbol, "timestamp",
               lag("timestamp") OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp") AS prev_timestamp,
               "close", lag("close") OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp") AS prev_close
        FROM history)
SELECT *, CASE WHEN prev_close <> 0 THEN "close" / prev_close - 1 END AS ret FROM r
