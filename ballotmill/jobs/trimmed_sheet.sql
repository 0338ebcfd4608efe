-- The coordinate sheet with trimmed names.
SELECT trim(district, $white_space) AS district, trim(subdistrict, $white_space) AS subdistrict, area, lat, lon,
       coalesce(NOT isnan(lat) AND NOT isnan(lon), false) AS is_point
FROM coordinates
