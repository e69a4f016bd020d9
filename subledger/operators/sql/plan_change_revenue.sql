WITH plans AS (
    SELECT DISTINCT * EXCLUDE (event_id, ingested_ts)
        REPLACE (trim(upper(plan_id)) AS plan_id, trim(upper(old_plan_id)) AS old_plan_id, trim(upper(new_plan_id)) AS new_plan_id)
    FROM plan_change_events),
price(plan, usd) AS (VALUES ('BASIC', 29), ('PRO', 99), ('TEAM', 249))
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, old_plan_id, new_plan_id, count(*) AS plan_changes,
    count(DISTINCT customer_id) AS customers,
    CAST(sum(coalesce(n.usd, 29) - coalesce(o.usd, 29)) AS DECIMAL(22, 2)) AS revenue_change_usd
FROM plans LEFT JOIN price o ON o.plan = old_plan_id LEFT JOIN price n ON n.plan = new_plan_id
WHERE old_plan_id <> '' AND new_plan_id <> '' AND old_plan_id <> new_plan_id
GROUP BY ALL
