"""DuckDB reference queries for the ``files`` jobs that do not parse file contents."""

DISCOVER_DATA_FILES = r"""
SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name,
       regexp_extract(file_name, '(?s)^(.+)\.[^.]*$', 1) AS stem,
       lower(regexp_extract(file_name, '(?s)^.+(\.[^.]*)$', 1)) AS extension,
       octet_length(content) AS size_bytes, landed_at
FROM landed_files WHERE extension IN ('.csv', '.xlsx')
"""

DUPLICATE_LANDED_FILES = f"""
SELECT path, landed_at, size_bytes,
       first(path) OVER (PARTITION BY content ORDER BY landed_at, path) AS original_path,
       count(*) OVER (PARTITION BY content) AS copies
FROM landed_files JOIN ({DISCOVER_DATA_FILES}) USING (path, landed_at)
WHERE size_bytes > 0 QUALIFY path != original_path
"""
