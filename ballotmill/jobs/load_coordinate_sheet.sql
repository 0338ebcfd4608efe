-- with: trimmed_sheet
SELECT district, subdistrict, area, lat, lon,
       CASE
           WHEN district IS NULL OR subdistrict IS NULL THEN 'no_name'
           WHEN NOT is_point THEN 'no_point'
           WHEN NOT EXISTS (
               FROM locations l
               WHERE trim(l.district, $white_space) = s.district AND trim(l.subdistrict, $white_space) = s.subdistrict
           ) THEN 'unused'
           WHEN count(*) OVER (PARTITION BY district, subdistrict, is_point) > 1 THEN 'repeated'
           ELSE 'ok'
       END AS status
FROM trimmed_sheet s
