SELECT target_table,
       CAST(row_number() OVER (PARTITION BY target_table ORDER BY column_order ASC NULLS LAST, target_column) AS INTEGER) AS position,
       target_column, value_path
FROM (SELECT DISTINCT ON (target_table, target_column) * FROM column_maps)
