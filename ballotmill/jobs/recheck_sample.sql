SELECT lid, province, area, row_number() OVER (PARTITION BY province, area ORDER BY sha256(lid))::INT AS draw_no,
       count(*) OVER (PARTITION BY province, area) AS population, population / ceil(population / 20) AS weight
FROM locations SEMI JOIN votes ON lid = location_key
QUALIFY draw_no <= ceil(population / 20)
