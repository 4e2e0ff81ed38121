-- include: _history
, c AS (SELECT stock_symbol, date,
               arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS "close"
        FROM history GROUP BY stock_symbol, date),
r AS (SELECT stock_symbol, date, lag(date) OVER w AS prev_date, "close", lag("close") OVER w AS prev_close
      FROM c WINDOW w AS (PARTITION BY stock_symbol ORDER BY date)),
t AS (SELECT stock_symbol, date, sum("close" * volume) AS turnover FROM history GROUP BY stock_symbol, date)
SELECT exchange, currency, date, count(*) AS symbols, count(*) FILTER (WHERE "close" > prev_close) AS rose,
       count(*) FILTER (WHERE "close" < prev_close) AS fell, count(*) FILTER (WHERE "close" = prev_close) AS unchanged,
       sum(turnover) AS turnover
FROM r JOIN t USING (stock_symbol, date) LEFT JOIN symbol_list USING (stock_symbol) GROUP BY exchange, currency, date
