-- with: abstention_amounts
WITH sums AS (
    SELECT province, election_type, measure, subdistrict, count(DISTINCT stored_unit) AS units,
           sum(amount)::BIGINT AS total
    FROM abstention_amounts
    WHERE location_type = $domestic
    GROUP BY ALL
)
SELECT province, election_type, measure,
       row_number() OVER (
           PARTITION BY province, election_type, measure ORDER BY per_unit DESC, subdistrict
       )::INT AS position,
       subdistrict, units, total, per_unit
FROM (SELECT *, round_even(total * 100 / units, 0) / 100 AS per_unit FROM sums)
QUALIFY position <= 10
