-- include: _history
, held AS (SELECT DISTINCT stock_symbol, ts, fetched_at FROM clean WHERE ts IS NOT NULL),
ends AS (SELECT *, lead(fetched_at) OVER (PARTITION BY stock_symbol, ts ORDER BY fetched_at) AS replaced_at FROM held),
replaced AS (SELECT stock_symbol, fetched_at, count(*) AS minutes, max(replaced_at) AS last FROM ends GROUP BY ALL),
live AS (SELECT stock_symbol, fetched_at, count(*) AS live_bars FROM history GROUP BY ALL),
downloads AS (SELECT stock_symbol, fetched_at, count(*) AS "rows" FROM clean GROUP BY ALL)
SELECT stock_symbol, fetched_at, "rows", coalesce(minutes, 0) AS minutes, coalesce(live_bars, 0) AS live_bars,
       CASE WHEN live_bars IS NULL THEN coalesce(last, fetched_at) END AS redundant_since
FROM downloads LEFT JOIN replaced USING (stock_symbol, fetched_at) LEFT JOIN live USING (stock_symbol, fetched_at)
