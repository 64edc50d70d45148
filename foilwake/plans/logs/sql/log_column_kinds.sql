SELECT DISTINCT file_path, column_name, position, kind, declared
FROM ({{log_cells}}) LEFT JOIN ({{declared_fields}}) ON column_name = field
