WITH choices AS (
    SELECT * FROM (
        SELECT *, unnest(['election_year', 'province', 'area', 'district', 'subdistrict', 'unit']) AS level_name,
               unnest([1, 2, 3, 4, 5, 6]) AS depth,
               trim(unnest([election_year, province, area, district, subdistrict, unit]), $white_space) AS choice
        FROM locations
    ) WHERE lower(choice) NOT IN ('', 'nan')
), domestic AS (
    SELECT * FROM choices WHERE depth > 3 OR location_type = $domestic
), two_provinces AS (
    SELECT * FROM domestic
    WHERE depth <= 2 OR province IN (SELECT DISTINCT choice FROM domestic WHERE depth = 2 ORDER BY 1 LIMIT 2)
), two_areas AS (
    SELECT * FROM two_provinces
    WHERE depth <= 3 OR area IN (SELECT DISTINCT choice FROM two_provinces WHERE depth = 3 ORDER BY 1 LIMIT 2)
), two_districts AS (
    SELECT * FROM two_areas
    WHERE depth <= 4 OR district IN (SELECT DISTINCT choice FROM two_areas WHERE depth = 4 ORDER BY 1 LIMIT 2)
), offered AS (
    SELECT 'first_two' AS filter_name, level_name, choice FROM two_districts
    WHERE depth <= 5 OR subdistrict IN (SELECT DISTINCT choice FROM two_districts WHERE depth = 5 ORDER BY 1 LIMIT 2)
    UNION SELECT 'everything', level_name, choice FROM choices WHERE depth <= 2
    UNION SELECT 'domestic', level_name, choice FROM domestic WHERE depth = 1 OR election_year = '2566'
    UNION SELECT 'some_areas', level_name, choice FROM domestic WHERE depth <= 3 OR area IN ('1', '2', '10')
    UNION SELECT 'some_sets', level_name, choice FROM choices WHERE depth IN (1, 2, 6) AND location_type = $outside
    UNION SELECT 'other_year', level_name, choice FROM choices WHERE depth = 1 OR (depth = 2 AND election_year = '2500')
)
SELECT *, row_number() OVER (PARTITION BY filter_name, level_name ORDER BY choice) AS position FROM offered
