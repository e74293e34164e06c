WITH population AS (SELECT * FROM integrate_registrations WHERE in_population = 1),
sets(quasi_set) AS (VALUES ('all'), ('without_region')),
classes AS (
    SELECT quasi_set, count(DISTINCT id_student) AS size
    FROM population, sets
    GROUP BY quasi_set, gender, age_band, disability, imd_band, highest_education, if(quasi_set = 'all', region, '')
), everybody AS (SELECT count(DISTINCT id_student) AS people FROM population)
SELECT quasi_set, count(size) AS equivalence_classes, min(size) AS min_k, count(*) FILTER (size < 5) AS classes_below_k,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS people_below_k, people,
       people_below_k / nullif(people, 0) AS share_people_below_k
FROM everybody, sets LEFT JOIN classes USING (quasi_set)
GROUP BY quasi_set, people
