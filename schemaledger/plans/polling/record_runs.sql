-- uses: source_state_update
SELECT source_name, source_id, last_update, last_change_time, last_success_time, is_last_success,
       (SELECT count(DISTINCT run_seq)
        FROM run_results r
        WHERE lower(rtrim(r.source_name, ' ')) = lower(rtrim(s.source_name, ' '))) AS runs_applied
FROM source_state_update s
