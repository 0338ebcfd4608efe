-- with: located_stats
SELECT election_type, province, list_sort(list(voters_turnout / total_voters)) AS rates
FROM located_stats
WHERE location_type = $domestic AND total_voters > 0
GROUP BY election_type, ROLLUP (province)
