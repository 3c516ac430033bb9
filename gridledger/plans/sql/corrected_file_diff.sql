-- Lines a corrected report changed, added or removed against its original report.
WITH l AS (
    SELECT DISTINCT source_file, hub, product, option_type, strike, CASE WHEN regexp_full_match(strip, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(strip, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(strip, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(strip, '%Y-%m-%d') AS DATE) END AS strip,
           settlement_price
    FROM cleared_settlements
), c AS (
    SELECT source_file AS c_file, replace(source_file, '_corrected', '') AS o_name, hub, product, option_type,
           strike, strip, settlement_price AS corrected_price
    FROM l WHERE contains(source_file, '_corrected')
), o AS (
    SELECT p.c_file, l.hub, l.product, l.option_type, l.strike, l.strip, l.settlement_price AS original_price
    FROM l JOIN (SELECT DISTINCT c_file, o_name FROM c) p ON l.source_file = p.o_name
), j AS (
    SELECT COALESCE(c.c_file, o.c_file) AS source_file,
           COALESCE(c.hub, o.hub) AS hub, COALESCE(c.product, o.product) AS product,
           COALESCE(c.option_type, o.option_type) AS option_type, COALESCE(c.strike, o.strike) AS strike,
           COALESCE(c.strip, o.strip) AS strip, o.original_price, c.corrected_price,
           CASE WHEN c.c_file IS NULL THEN 'removed' WHEN o.c_file IS NULL THEN 'added'
                WHEN o.original_price IS DISTINCT FROM c.corrected_price THEN 'changed' END AS change
    FROM c FULL OUTER JOIN o
      ON c.c_file = o.c_file AND c.hub IS NOT DISTINCT FROM o.hub AND c.product IS NOT DISTINCT FROM o.product
     AND c.option_type IS NOT DISTINCT FROM o.option_type AND c.strike IS NOT DISTINCT FROM o.strike
     AND c.strip IS NOT DISTINCT FROM o.strip
)
SELECT * FROM j WHERE change IS NOT NULL
