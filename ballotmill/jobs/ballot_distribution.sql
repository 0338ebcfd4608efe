-- with: located_stats
SELECT province, area, election_type, unnest(['บัตรดี', 'บัตรเสีย', 'ไม่ลงคะแนน']) AS ballot_kind, unnest(sums) AS ballots
FROM (
    SELECT province, area, election_type,
           [sum(valid_ballots), sum(invalid_ballots), sum(blank_ballots)]::BIGINT[] AS sums
    FROM located_stats
    GROUP BY ALL
)
