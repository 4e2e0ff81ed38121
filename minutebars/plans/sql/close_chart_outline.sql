-- include: _history
, placed AS (
    SELECT stock_symbol, "timestamp", "close",
           epoch("timestamp")::BIGINT - min(epoch("timestamp")::BIGINT) OVER s AS since,
           max(epoch("timestamp")::BIGINT) OVER s - min(epoch("timestamp")::BIGINT) OVER s AS span
    FROM history WHERE "close" IS NOT NULL WINDOW s AS (PARTITION BY stock_symbol)
), columned AS (
    SELECT *, CASE WHEN span = 0 THEN 0 ELSE least(999, 1000 * since // span) END::INT AS chart_column FROM placed
)
SELECT stock_symbol, "timestamp", "close", chart_column FROM columned
WINDOW c AS (PARTITION BY stock_symbol, chart_column)
QUALIFY 1 IN (row_number() OVER (c ORDER BY "timestamp"), row_number() OVER (c ORDER BY "timestamp" DESC),
              row_number() OVER (c ORDER BY "close", "timestamp"), row_number() OVER (c ORDER BY "close" DESC, "timestamp"))
