-- Change of every curve point against the previous settlement of the same series and strip.
SELECT series, strip, trade_date, price, prev_trade_date, prev_price,
       CAST(price - prev_price AS DECIMAL(18,6)) AS change, (price - prev_price) = 0 AS unchanged
FROM (
    SELECT *, LAG(trade_date) OVER w AS prev_trade_date, LAG(price) OVER w AS prev_price
    FROM {{curve_points}} c
    WINDOW w AS (PARTITION BY series, strip ORDER BY trade_date)
)
