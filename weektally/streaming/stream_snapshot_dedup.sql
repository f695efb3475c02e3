SELECT week_end,
       count(*) AS n_rows,
       count(DISTINCT account_id) AS n_accounts,
       coalesce(sum(active), 0)::BIGINT AS active_sum
FROM (SELECT DISTINCT week_end, account_id, app_id, tier, active FROM connections)
GROUP BY week_end
