WITH m AS (SELECT DISTINCT ON (target_table, target_column) target_table, target_column, target_type,
                  lower(trim(target_type)) AS t FROM column_maps),
r AS (
    SELECT *, CASE
        WHEN t IN ('varchar', 'text', 'name') THEN 'string'
        WHEN regexp_matches(t, '^(varchar|char)\s*\(\s*[0-9]+\s*\)$')
             AND CAST(regexp_extract(t, '\(\s*([0-9]+)', 1) AS INTEGER) > 0 THEN 'string'
        WHEN t = 'int2' THEN 'smallint'
        WHEN t IN ('int', 'int4') THEN 'int'
        WHEN t = 'int8' THEN 'bigint'
        WHEN t = 'numeric' THEN 'decimal(38,18)'
        WHEN regexp_matches(t, '^numeric\s*\(\s*[0-9]+\s*,\s*[0-9]+\s*\)$')
             AND CAST(regexp_extract(t, '\(\s*([0-9]+)', 1) AS INTEGER) BETWEEN 1 AND 38
             AND CAST(regexp_extract(t, ',\s*([0-9]+)', 1) AS INTEGER) <= CAST(regexp_extract(t, '\(\s*([0-9]+)', 1) AS INTEGER)
            THEN 'decimal(' || CAST(CAST(regexp_extract(t, '\(\s*([0-9]+)', 1) AS INTEGER) AS VARCHAR) || ','
                 || CAST(CAST(regexp_extract(t, ',\s*([0-9]+)', 1) AS INTEGER) AS VARCHAR) || ')'
        WHEN t = 'real' THEN 'float'
        WHEN t IN ('float', 'float8') THEN 'double'
        WHEN t = 'bool' THEN 'boolean'
        WHEN t = 'date' THEN 'date'
        WHEN t = 'timestamp' THEN 'timestamp_ntz'
        WHEN t = 'timestamptz' THEN 'timestamp'
    END AS spark_type
    FROM m
)
SELECT target_table, target_column, target_type, spark_type,
       CASE WHEN regexp_matches(t, '^(varchar|char)\s*\(\s*[0-9]+\s*\)$') AND spark_type IS NOT NULL
            THEN CAST(regexp_extract(t, '\(\s*([0-9]+)', 1) AS INTEGER) END AS max_chars,
       spark_type IS NOT NULL AS supported
FROM r
