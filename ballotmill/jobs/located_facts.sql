-- with: located_votes, located_stats
-- Both located facts as one table.
SELECT election_type, lid, province, area, district, subdistrict, unit,
       votes_received AS votes, 0 AS eligible, 0 AS turnout, 0 AS valid
FROM located_votes
UNION ALL
SELECT election_type, lid, province, area, district, subdistrict, unit, 0, total_voters, voters_turnout, valid_ballots
FROM located_stats
