SELECT 'rows' AS section, table_name AS item, CAST(row_count AS DOUBLE) AS value FROM {{profile_row_counts}}
UNION ALL SELECT 'plan_mix', plan_id, CAST(share AS DOUBLE) FROM {{profile_plan_mix}}
UNION ALL SELECT 'channel_mix', channel, CAST(share AS DOUBLE) FROM {{profile_channel_mix}}
UNION ALL SELECT 'failure_rate', 'all', CAST(failure_rate AS DOUBLE) FROM {{profile_failure_rate}}
UNION ALL SELECT 'top_failure_reasons', failure_reason, CAST(invoices AS DOUBLE) FROM {{profile_top_failure_reasons}}
UNION ALL SELECT 'avg_amount_by_plan', plan_id, CAST(avg_amount_usd AS DOUBLE) FROM {{profile_avg_amount_by_plan}}
