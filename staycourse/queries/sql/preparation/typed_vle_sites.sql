SELECT
    nullif(code_module, '?') IS NULL
        OR nullif(code_presentation, '?') IS NULL
        OR NOT regexp_full_match(coalesce(trim(nullif(week_from, '?'), ' '), ''), '(-?[0-9]{1,9})?')
        OR NOT regexp_full_match(coalesce(trim(nullif(week_to, '?'), ' '), ''), '(-?[0-9]{1,9})?') AS junk,
    id_site,
    trim(nullif(code_module, '?'), ' ') AS code_module,
    trim(nullif(code_presentation, '?'), ' ') AS code_presentation,
    trim(nullif(activity_type, '?'), ' ') AS activity_type,
    try_cast(trim(nullif(week_from, '?'), ' ') AS BIGINT) AS week_from,
    try_cast(trim(nullif(week_to, '?'), ' ') AS BIGINT) AS week_to
FROM vle_sites
