-- Contract lines repeated within one report, or with a NULL or unparseable strip.
WITH l AS (
    SELECT source_file, hub, product, option_type, strike, CASE WHEN regexp_full_match(strip, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(strip, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(strip, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(strip, '%Y-%m-%d') AS DATE) END AS strip, settlement_price
    FROM cleared_settlements
), g AS (
    SELECT source_file, hub, product, option_type, strike, strip, COUNT(*) AS rows,
           COUNT(DISTINCT settlement_price) + MAX(CASE WHEN settlement_price IS NULL THEN 1 ELSE 0 END) AS distinct_prices
    FROM l GROUP BY ALL
)
SELECT g.source_file, g.hub, g.product, g.option_type, g.strike, g.strip, g.rows, g.distinct_prices,
       EXISTS (SELECT 1 FROM instrument_map m WHERE m.hub = g.hub AND m.product = g.product) AS mapped
FROM g WHERE g.rows > 1 OR g.strip IS NULL
