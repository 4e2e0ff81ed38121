WITH seen AS (
    SELECT 'minute_bars' AS source, stock_symbol AS raw_symbol, count(*) AS "rows" FROM minute_bars GROUP BY 2
    UNION ALL
    SELECT 'feed_replies', stock_symbol, count(*) FROM feed_replies GROUP BY 2
)
SELECT s.source, s.raw_symbol, s."rows", l.stock_symbol AS listed_match
FROM seen s
LEFT JOIN symbol_list l
  ON l.stock_symbol = upper(regexp_replace(s.raw_symbol, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g'))
WHERE s.raw_symbol NOT IN (SELECT stock_symbol FROM symbol_list)
