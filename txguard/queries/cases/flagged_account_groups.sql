-- The accounts that rule-breaking payments link; each takes over lower group names until none is left.
-- uses: rule_hits
WITH RECURSIVE flagged AS (
    SELECT source_account, destination_account FROM transfers JOIN rule_hits USING (row_id)
    WHERE rule_hit = 1 AND source_account NOT IN ('', '-1', destination_account) AND destination_account NOT IN ('', '-1')
), links(account_no, neighbour) AS (
    SELECT DISTINCT unnest([source_account, destination_account]), unnest([destination_account, source_account])
    FROM flagged
), members(account_no, group_account) USING KEY (account_no) AS (
    SELECT DISTINCT account_no, account_no FROM links
    UNION ALL
    SELECT neighbour, min(changed.group_account)
    FROM members changed JOIN links USING (account_no) JOIN recurring.members known ON known.account_no = neighbour
    WHERE changed.group_account < known.group_account
    GROUP BY neighbour
)
SELECT account_no, group_account, count(*) OVER (PARTITION BY group_account) AS group_size, n_neighbours
FROM members JOIN (SELECT account_no, count(*) AS n_neighbours FROM links GROUP BY account_no) USING (account_no)
