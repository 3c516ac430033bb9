-- Model feed rows with their snapshot label (trade date as MM_dd_yyyy).
SELECT strftime(trade_date, '%m_%d_%Y') AS snapshot_label, * FROM {{model_feed}} x
