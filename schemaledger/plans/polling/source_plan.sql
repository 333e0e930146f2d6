-- uses: active_sources, first_run_flags
SELECT a.*, f.is_first_run FROM active_sources a JOIN first_run_flags f USING (source_name)
