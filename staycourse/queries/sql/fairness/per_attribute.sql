SELECT *, coalesce(level, 'Missing') AS group_name
FROM $rows UNPIVOT INCLUDE NULLS (level FOR attribute IN (gender, age_band, disability, imd_band))
