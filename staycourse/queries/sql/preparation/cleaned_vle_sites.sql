SELECT *
FROM (SELECT DISTINCT * EXCLUDE (junk) FROM typed_vle_sites WHERE NOT junk)
QUALIFY count(*) OVER (PARTITION BY id_site) = 1
