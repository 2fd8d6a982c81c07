-- uses: rejected_loans
SELECT stage_no, stage,
       (raw - sum(rows_lost) OVER (ORDER BY stage_no))::BIGINT AS rows_left,
       rows_lost,
       (raw - sum(rows_lost) OVER (ORDER BY stage_no)) / nullif(raw, 0) AS share_left
FROM (
    SELECT stage_no, stage,
           (SELECT count(*) FROM loans) AS raw,
           (SELECT count(*) FROM rejected_loans r WHERE r.reason = stages.reason) AS rows_lost
    FROM (VALUES (1, 'raw', NULL),
                 (2, 'complete', 'incomplete'),
                 (3, 'sector', 'unknown_sector'),
                 (4, 'industry_group', 'unknown_group'),
                 (5, 'industry', 'unknown_industry')) stages(stage_no, stage, reason)
)
