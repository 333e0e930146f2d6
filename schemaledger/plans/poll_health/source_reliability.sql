SELECT source_id, update_time::DATE AS run_date, count(*) AS run_count,
       count(*) FILTER (is_success) AS success_count,
       count(*) FILTER (is_success) / count(*) AS success_rate,
       sum(update_count)::BIGINT AS update_total, sum(error_count)::BIGINT AS error_total,
       sum(time_use) FILTER (is_success) / count(*) FILTER (is_success) AS mean_time_use,
       max(time_use) FILTER (is_success) AS max_time_use
FROM run_log
GROUP BY ALL
