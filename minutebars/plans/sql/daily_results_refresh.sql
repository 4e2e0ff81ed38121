-- include: _history
, old AS (
    SELECT stock_symbol, ts, "open", high, low, "close", volume, CAST(ts AS DATE) AS date
    FROM clean WHERE ts IS NOT NULL AND fetched_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, ts
        ORDER BY fetched_at DESC, volume DESC NULLS LAST, "close" DESC NULLS LAST,
                 "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
changed AS (
    SELECT h.stock_symbol, h.date,
           count(*) FILTER (WHERE o.ts IS NULL) AS added_bars,
           count(*) FILTER (WHERE o.ts IS NOT NULL) AS revised_bars
    FROM history h LEFT JOIN old o ON h.stock_symbol = o.stock_symbol AND h."timestamp" = o.ts
    WHERE o.ts IS NULL OR h."open" IS DISTINCT FROM o."open" OR h.high IS DISTINCT FROM o.high
       OR h.low IS DISTINCT FROM o.low OR h."close" IS DISTINCT FROM o."close" OR h.volume IS DISTINCT FROM o.volume
    GROUP BY h.stock_symbol, h.date
),
old_days AS (SELECT stock_symbol, date, avg("close") AS c, sum(volume) AS v FROM old GROUP BY ALL),
new_days AS (SELECT stock_symbol, date, avg("close") AS c, sum(volume) AS v FROM history GROUP BY ALL)
SELECT c.stock_symbol, c.date, added_bars, revised_bars, o.c AS old_avg_close, n.c AS avg_close,
       CAST(o.v AS BIGINT) AS old_total_volume, CAST(n.v AS BIGINT) AS total_volume
FROM changed c JOIN new_days n USING (stock_symbol, date) LEFT JOIN old_days o USING (stock_symbol, date)
