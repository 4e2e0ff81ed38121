-- include: _history
SELECT stock_symbol, date,
       arg_min("open", "timestamp") FILTER (WHERE "open" IS NOT NULL) AS "open",
       max(high) AS high, min(low) AS low,
       arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS "close",
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM history GROUP BY stock_symbol, date
