-- include: _history
, c AS (SELECT stock_symbol, date, arg_max("close", "timestamp") FILTER (WHERE "close" IS NOT NULL) AS "close"
        FROM history GROUP BY stock_symbol, date HAVING "close" > 0),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM c)),
n AS (SELECT c.*, number FROM c JOIN days USING (date)),
ranked AS (
    SELECT a.date, a.stock_symbol, coalesce(later."close" / a."close" - 1, 0) AS ret,
           row_number() OVER (PARTITION BY a.date ORDER BY a."close" / b."close" DESC, a.stock_symbol) AS place,
           count(*) OVER (PARTITION BY a.date) AS ranked
    FROM n a JOIN n b ON b.stock_symbol = a.stock_symbol AND b.number = a.number - 5
    LEFT JOIN n later ON later.stock_symbol = a.stock_symbol AND later.number = a.number + 1
    WHERE a.number < (SELECT max(number) FROM days)
), held AS (SELECT date, ranked, count(*) AS held, avg(ret) AS ret FROM ranked WHERE place <= ceil(ranked / 10) GROUP BY date, ranked)
SELECT *, product(1 + ret) OVER (ORDER BY date) AS value FROM held
