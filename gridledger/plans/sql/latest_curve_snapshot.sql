-- Every row of each series on its latest trade date.
WITH c AS (SELECT * FROM {{curve_points}} x)
SELECT c.series, c.strip, c.trade_date, c.price
FROM c JOIN (SELECT series, MAX(trade_date) AS trade_date FROM c GROUP BY series) m USING (series, trade_date)
