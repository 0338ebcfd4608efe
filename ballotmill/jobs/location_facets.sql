WITH offered AS (
    SELECT 'election_year' AS level_name, election_year AS value, location_type FROM locations
    UNION ALL BY NAME
    SELECT 'province' AS level_name, province AS value, location_type, election_year FROM locations
    UNION ALL BY NAME
    SELECT 'area' AS level_name, area AS value, location_type, election_year, province FROM locations
    UNION ALL BY NAME
    SELECT 'district' AS level_name, district AS value, * EXCLUDE (lid, district, subdistrict, unit) FROM locations
    UNION ALL BY NAME
    SELECT 'subdistrict' AS level_name, subdistrict AS value, * EXCLUDE (lid, subdistrict, unit) FROM locations
    UNION ALL BY NAME
    SELECT 'unit' AS level_name, unit AS value, * EXCLUDE (lid, unit) FROM locations
)
SELECT level_name, location_type, election_year, province, area, district, subdistrict,
       coalesce(list_sort(list(DISTINCT choice) FILTER (lower(choice) NOT IN ('', 'nan'))), []) AS choices
FROM (SELECT *, trim(value, $white_space) AS choice FROM offered)
GROUP BY ALL
