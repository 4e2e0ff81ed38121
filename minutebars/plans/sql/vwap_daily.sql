-- include: _history
SELECT stock_symbol, date,
       CAST(coalesce(sum(volume) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL
                                       AND volume IS NOT NULL), 0) AS BIGINT) AS volume,
       sum((high + low + "close") / 3 * volume) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL
            AND "close" IS NOT NULL AND volume IS NOT NULL)
         / nullif(sum(volume) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL
                                     AND volume IS NOT NULL), 0) AS vwap
FROM history GROUP BY stock_symbol, date
