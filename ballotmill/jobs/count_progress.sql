-- with: party_votes
WITH hourly AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(processed_at))) AS hour_start, pid, sum(votes_received) AS votes
    FROM party_votes JOIN processed_files ON filename = source_file
    WHERE election_type = $list AND processed_at IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT hours.hour_start, pid,
           coalesce(sum(votes) FILTER (hourly.hour_start = hours.hour_start), 0)::BIGINT AS hour_votes,
           coalesce(sum(votes) FILTER (hourly.hour_start <= hours.hour_start), 0)::BIGINT AS running_votes
    FROM (SELECT DISTINCT hour_start FROM hourly) hours, hourly
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY running_votes DESC, pid)::INT AS position FROM running
