-- include: _history
, downloads AS (
    SELECT stock_symbol, fetched_at, min(ts) AS first, max(ts) AS last FROM clean WHERE ts IS NOT NULL
    AND stock_symbol IN (SELECT stock_symbol FROM symbol_list WHERE active)
    GROUP BY stock_symbol, fetched_at
),
holes AS (
    SELECT DISTINCT a.stock_symbol, a.last AS covered_until,
           (SELECT min(b.first) FROM downloads b WHERE b.stock_symbol = a.stock_symbol AND b.first > a.last) AS covered_from
    FROM downloads a
    WHERE NOT EXISTS (SELECT 1 FROM downloads b WHERE b.stock_symbol = a.stock_symbol AND b.first <= a.last AND b.last > a.last)
),
minutes AS (SELECT DISTINCT ts FROM clean WHERE ts IS NOT NULL),
reach AS (SELECT max(fetched_at) AT TIME ZONE 'UTC' - INTERVAL 480 HOURS AS since FROM minute_bars)
SELECT stock_symbol, covered_until, covered_from, count(*) AS missed_minutes,
       count(*) FILTER (WHERE ts >= since) AS recoverable_minutes
FROM holes JOIN minutes ON ts > covered_until AND ts < covered_from CROSS JOIN reach
GROUP BY stock_symbol, covered_until, covered_from
