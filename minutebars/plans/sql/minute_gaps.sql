-- include: _history
, g AS (SELECT *, date_diff('minute', lag("timestamp") OVER (PARTITION BY stock_symbol, date ORDER BY "timestamp"),
                            "timestamp") - 1 AS gap FROM history)
SELECT stock_symbol, date, min("timestamp") AS first_minute, max("timestamp") AS last_minute,
       count(*) AS bars, date_diff('minute', min("timestamp"), max("timestamp")) + 1 - count(*) AS missing,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY stock_symbol, date
