-- include: _history
, counted AS (
    SELECT stock_symbol, date,
           CASE WHEN CAST("timestamp" AS TIME) < TIME '09:30:00' THEN 'pre'
                WHEN CAST("timestamp" AS TIME) < TIME '16:00:00' THEN 'regular' ELSE 'post' END AS session,
           (high + low + "close") / 3 AS typical,
           CASE WHEN high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL THEN volume END AS volume
    FROM history)
SELECT stock_symbol, date, session, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       sum(typical * volume) / nullif(sum(volume), 0) AS vwap
FROM counted GROUP BY ALL
