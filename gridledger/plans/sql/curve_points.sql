-- Long-form curve history: every mapped instrument's price per trade date and strip, from the winning file.
SELECT trade_date, series, strip, feed, price, source_file FROM {{part_winning_lines}} w
