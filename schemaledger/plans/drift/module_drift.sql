-- uses: baseline_objects
WITH copies AS (
    SELECT db_id, name_key, object_type,
           trim(regexp_replace(definition, '[ \t\r\n]+', ' ', 'g'), ' ') AS text
    FROM baseline_objects
    JOIN catalog_modules USING (db_id, object_id)
    WHERE object_type <> 'U' AND definition IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER same_text AS variant_copies, min(db_id) OVER same_text AS first_db,
           count(*) OVER (PARTITION BY name_key, object_type) AS total_copies
    FROM copies
    WINDOW same_text AS (PARTITION BY name_key, object_type, text)
)
SELECT db_id, name_key, object_type,
       dense_rank() OVER (PARTITION BY name_key, object_type ORDER BY variant_copies DESC, first_db)
           AS variant_no,
       variant_copies, total_copies
FROM counted
WHERE variant_copies < total_copies
