-- include: _clean_as_of
SELECT stock_symbol, ts AS "timestamp", "open", high, low, "close", volume, fetched_at
FROM clean WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_symbol, ts
    ORDER BY fetched_at DESC, volume DESC NULLS LAST, "close" DESC NULLS LAST,
             "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
