-- with: unit_sums
SELECT location_key, election_type, votes, valid,
       CASE
           WHEN valid IS NULL THEN 'awaiting_stats'
           WHEN votes IS NULL THEN 'awaiting_votes'
           WHEN votes = valid THEN 'balanced'
           ELSE 'unbalanced'
       END AS status
FROM unit_sums
