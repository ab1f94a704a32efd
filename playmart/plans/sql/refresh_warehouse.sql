SELECT table_name, row_count FROM warehouse_sizes
