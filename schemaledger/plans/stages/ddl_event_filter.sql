SELECT *
FROM trace_events
WHERE event_class IN (46, 47, 164)
  AND event_subclass = 0
  AND object_type_code IN (8272, 8277, 8278, 17993, 18004, 20038, 22868)
