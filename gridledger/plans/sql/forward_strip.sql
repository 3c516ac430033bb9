-- Every curve from the prompt month onward for every trade date; NULL prices stay rows.
SELECT trade_date, series, strip, price FROM {{part_model_rows}} r
