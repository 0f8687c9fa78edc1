"""SQL equivalents of the inbox jobs."""

FORMAT_DISPATCH = r"""
    SELECT file_path, extension,
           CASE WHEN extension = '.csv' THEN 'load' WHEN extension IN ('.xlsx', '.xls') THEN 'convert'
                ELSE 'reject' END AS route,
           CASE WHEN extension = '.csv' THEN file_path
                WHEN extension IN ('.xlsx', '.xls') THEN left(file_path, -length(extension)) || '.csv' END AS csv_path
    FROM (
        SELECT file_path, lower(regexp_extract(file_path, '[^./][^/]*(\.[^./]*)$', 1)) AS extension FROM rule_files
    )
"""
