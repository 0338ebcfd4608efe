-- with: located_stats
WITH units AS (
    SELECT *, voters_turnout / total_voters AS rate, ln(total_voters) AS size
    FROM located_stats
    WHERE election_type = $list AND location_type = $domestic AND voters_turnout > 0 AND voters_turnout <= total_voters
), constituencies AS (
    SELECT province, area, avg(rate) AS mean_rate, avg(size) AS mean_size,
           regr_sxy(rate, size) AS sxy, regr_sxx(rate, size) AS sxx
    FROM units
    GROUP BY ALL
), fitted AS (
    SELECT stat_id, location_key, rate,
           mean_rate + (size - mean_size) * (SELECT if(sum(sxx) > 0, sum(sxy) / sum(sxx), 0) FROM constituencies)
               AS expected
    FROM units JOIN constituencies USING (province, area)
)
SELECT *, abs(rate - expected) > greatest(0.000001, 3 * sqrt(avg((rate - expected) ^ 2) OVER ())) AS outlier FROM fitted
