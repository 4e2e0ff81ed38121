-- include: _history
, c AS (SELECT stock_symbol, date,
               arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS "close"
        FROM history GROUP BY stock_symbol, date),
r AS (SELECT stock_symbol, date, lag(date) OVER w AS prev_date, "close", lag("close") OVER w AS prev_close
      FROM c WINDOW w AS (PARTITION BY stock_symbol ORDER BY date))
SELECT *, CASE WHEN prev_close <> 0 THEN "close" / prev_close - 1 END AS ret FROM r
