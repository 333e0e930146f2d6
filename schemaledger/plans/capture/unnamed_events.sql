-- uses: capture_gate
SELECT DISTINCT * FROM capture_gate WHERE object_name IS NULL
