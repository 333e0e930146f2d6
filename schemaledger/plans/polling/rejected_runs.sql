-- uses: resolve_source_ids
SELECT run_seq, run_time, source_name, source_id, reason
FROM resolve_source_ids
WHERE reason IS NOT NULL
