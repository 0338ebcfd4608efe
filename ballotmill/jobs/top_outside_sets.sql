-- with: abstention_amounts
SELECT province, election_type,
       row_number() OVER (
           PARTITION BY province, election_type ORDER BY sum(amount) DESC, unit_no, unit
       )::INT AS position,
       unit, sum(amount)::BIGINT AS blanks
FROM abstention_amounts
WHERE location_type = $outside AND measure = 'blank'
GROUP BY province, election_type, unit, unit_no
QUALIFY position <= 10
