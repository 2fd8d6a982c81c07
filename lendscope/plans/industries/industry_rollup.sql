-- uses: clean_loans
WITH nodes AS (
    SELECT [sector, industry_group, industry][:depth] AS path, count(*) AS loan_count,
           sum(loan_amount)::DECIMAL(28, 2) AS loan_amount, sum(jobs_retained)::BIGINT AS jobs
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM clean_loans)
    GROUP BY path
)
SELECT len(n.path)::INT AS depth, n.path[1] AS sector, n.path[2] AS industry_group,
       n.path[3] AS industry, n.loan_count, n.loan_amount, n.jobs,
       n.loan_amount::DOUBLE / nullif(parent.loan_amount, 0) AS parent_share,
       parent_share * parent.loan_count / n.loan_count AS parent_index
FROM nodes n LEFT JOIN nodes parent ON parent.path = array_pop_back(n.path) AND len(n.path) > 0
