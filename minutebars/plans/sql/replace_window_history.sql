-- include: _history
, spans AS (
    SELECT stock_symbol, fetched_at, min(ts) AS span_start, max(ts) AS span_end
    FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT h.stock_symbol, h."timestamp", h."open", h.high, h.low, h."close", h.volume, h.fetched_at
FROM history h
WHERE NOT EXISTS (
    SELECT 1 FROM spans s
    WHERE s.stock_symbol = h.stock_symbol AND s.fetched_at > h.fetched_at
      AND s.span_start <= h."timestamp" AND s.span_end >= h."timestamp")
