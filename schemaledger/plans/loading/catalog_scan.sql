SELECT * REPLACE (rtrim(object_type, ' ') AS object_type) FROM catalog_objects
