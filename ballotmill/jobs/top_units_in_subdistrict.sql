-- with: abstention_amounts
SELECT election_type, district, subdistrict, measure,
       row_number() OVER (
           PARTITION BY election_type, district, subdistrict, measure ORDER BY sum(a.amount) DESC, unit_no, unit
       )::INT AS position,
       unit, sum(a.amount)::BIGINT AS amount
FROM abstention_amounts a
WHERE location_type = $domestic AND district IS NOT NULL AND subdistrict IS NOT NULL
GROUP BY election_type, district, subdistrict, measure, unit, unit_no
QUALIFY position <= 10
