-- uses: change_set
SELECT * EXCLUDE (db_id, name_key) FROM change_set
