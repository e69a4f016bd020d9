SELECT 'base_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM base_customers
UNION ALL SELECT 'base_users', count(*) FROM base_users
UNION ALL SELECT 'base_subscriptions', count(*) FROM base_subscriptions
UNION ALL SELECT 'base_invoices_payments', count(*) FROM base_invoices_payments
