-- include: _history
, ranked AS (
    SELECT stock_symbol, row_number() OVER (ORDER BY count(*) DESC, stock_symbol) AS r
    FROM history GROUP BY stock_symbol
),
pair AS (
    SELECT max(stock_symbol) FILTER (WHERE r = 1) AS a, max(stock_symbol) FILTER (WHERE r = 2) AS b FROM ranked
)
