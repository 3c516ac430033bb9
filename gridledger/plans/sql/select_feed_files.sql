-- Report files each feed reads (exact name prefix), with time, row count and correction flag.
SELECT source_file,
       CASE WHEN starts_with(source_file, 'icecleared_power') THEN 'power' ELSE 'gas' END AS feed,
       MAX(file_mtime) AS file_mtime, COUNT(*) AS rows, contains(source_file, '_corrected') AS corrected
FROM cleared_settlements
WHERE starts_with(source_file, 'icecleared_power') OR starts_with(source_file, 'icecleared_gas')
GROUP BY source_file
