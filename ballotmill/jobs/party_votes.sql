-- with: located_votes
-- Located votes that have a party.
SELECT v.*, p.pid, p.name AS party, NULL::VARCHAR AS candidate
FROM located_votes v JOIN parties p ON p.pid = v.party_key
WHERE election_type = $list
UNION ALL
SELECT v.*, p.pid, p.name, c.name
FROM located_votes v JOIN candidates c ON c.cid = v.candidate_key JOIN parties p ON p.pid = c.party_number
WHERE election_type = $const
