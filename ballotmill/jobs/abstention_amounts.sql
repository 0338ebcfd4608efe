-- with: located_stats
-- Each located row once for its blank ballots and once for its no-shows, with the number in its unit label.
SELECT *, unnest(['blank', 'no_show']) AS measure,
       unnest([blank_ballots, total_voters::BIGINT - voters_turnout]) AS amount,
       ('0' || regexp_extract(translate(unit, '๐๑๒๓๔๕๖๗๘๙', '0123456789'), '[0-9]+'))::HUGEINT AS unit_no
FROM located_stats
