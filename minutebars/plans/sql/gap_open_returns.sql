-- include: _history
, reg AS (SELECT * FROM history
          WHERE hour("timestamp") * 60 + minute("timestamp") BETWEEN 570 AND 959),
d AS (SELECT stock_symbol, date,
             arg_min("open", "timestamp") FILTER (WHERE "open" IS NOT NULL) AS day_open,
             arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS day_close
      FROM reg GROUP BY stock_symbol, date),
p AS (SELECT *,
             last(CASE WHEN day_close IS NOT NULL THEN date END IGNORE NULLS) OVER w AS prev_date,
             last(day_close IGNORE NULLS) OVER w AS prev_close
      FROM d WINDOW w AS (PARTITION BY stock_symbol ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT stock_symbol, date, day_open, prev_date, prev_close,
       CASE WHEN prev_close <> 0 THEN day_open / prev_close - 1 END AS gap
FROM p WHERE day_open IS NOT NULL
