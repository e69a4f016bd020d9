SELECT i.invoice_id, i.customer_id, i.invoice_date, i.amount_usd, i.final_status,
       c.country AS customer_country, c.channel AS customer_channel, c.plan_id AS customer_plan_id
FROM base_invoices_payments i LEFT JOIN base_customers c ON i.customer_id = c.customer_id
