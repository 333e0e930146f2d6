-- The three parts of every table's script, once for each line break nl.
-- uses: baseline_objects, column_definitions, index_key_catalog, default_catalog
WITH live AS (
    SELECT db_id, object_id, b.name_key, b.object_name, o.object_name AS bare_name,
           unnest([chr(10), chr(13) || chr(10)]) AS nl
    FROM baseline_objects b
    JOIN catalog_objects o USING (db_id, object_id)
    WHERE b.object_type = 'U'
),
column_lines AS (
    SELECT db_id, object_id, nl,
           string_agg(IF(place > 1, ',' || nl, '') || column_text, '' ORDER BY place) AS text
    FROM (SELECT *, row_number() OVER (PARTITION BY db_id, object_id ORDER BY column_no) AS place
          FROM column_definitions)
    JOIN live USING (db_id, object_id)
    GROUP BY ALL
),
key_lines AS (
    SELECT db_id, object_id, nl, bare_name, index_no, index_name, index_kind, clustering,
           bool_or(column_name IS NULL OR index_name IS NULL) AS broken,
           string_agg('    ' || IF(place > 1, ',', '') || column_name || nl, '' ORDER BY place)
               AS text
    FROM (SELECT *, row_number() OVER (PARTITION BY db_id, object_id, index_no
                                       ORDER BY key_no, column_no) AS place
          FROM index_key_catalog)
    JOIN live USING (db_id, object_id)
    GROUP BY ALL
),
index_blocks AS (
    SELECT db_id, object_id, nl, bool_or(broken) AS broken,
           string_agg(
               IF(index_kind = 'INDEX',
                  format('CREATE {} INDEX {} ON {}', clustering, index_name, bare_name),
                  format('ALTER TABLE {} ADD CONSTRAINT {} {} {}', bare_name, index_name,
                         index_kind, clustering))
                   || nl || '(' || nl || text || ')' || nl || 'GO' || nl,
               '' ORDER BY index_no) AS text
    FROM key_lines
    GROUP BY ALL
),
default_blocks AS (
    SELECT db_id, object_id, nl, count(*) AS n, bool_or(definition IS NULL) AS broken,
           string_agg(
               format('ALTER TABLE {} ADD CONSTRAINT {} default {} for {}', bare_name,
                      constraint_name, definition, column_name) || nl || 'GO' || nl,
               '' ORDER BY column_no) AS text
    FROM default_catalog
    JOIN live USING (db_id, object_id)
    GROUP BY ALL
)
SELECT db_id, object_id, name_key, object_name, nl,
       nl || '(' || nl || coalesce(c.text, '') || nl || ')' || nl || 'GO' || nl || nl
           AS column_list,
       IF(NOT i.broken, i.text || nl, '') AS index_ddl,
       coalesce(d.n, 0) AS default_count,
       IF(d.broken, '', coalesce(d.text, '') || nl) AS default_ddl
FROM live
LEFT JOIN column_lines c USING (db_id, object_id, nl)
LEFT JOIN index_blocks i USING (db_id, object_id, nl)
LEFT JOIN default_blocks d USING (db_id, object_id, nl)
