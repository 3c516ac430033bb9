-- Rows of both workbook sheets with a sheet name and a common value column.
SELECT source_file, sheet_row, plant_id, interval_label, received_at, amount AS value, 'revenue' AS sheet
FROM revenue_intervals
UNION ALL
SELECT source_file, sheet_row, plant_id, interval_label, received_at, output_mw, 'generation'
FROM generation_intervals
