WITH sums AS (
    SELECT source_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy,
           count(*) * sum(x * x) - sum(x) * sum(x) AS xx,
           count(*) * sum(y * y) - sum(y) * sum(y) AS yy,
           count(*) * sum(x * y) - sum(x) * sum(y) AS xy
    FROM (SELECT source_id, update_count::HUGEINT AS x, time_use::HUGEINT AS y
          FROM run_log WHERE is_success)
    GROUP BY source_id
)
SELECT source_id, n AS run_count, (sy - xy / nullif(xx, 0) * sx) / n AS base_time,
       xy / nullif(xx, 0) AS time_per_update,
       (xy / nullif(xx, 0)) * (xy / nullif(yy, 0)) AS r_squared
FROM sums
