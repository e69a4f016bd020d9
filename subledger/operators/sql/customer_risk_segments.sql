SELECT month, customer_id, failed_invoices, has_cancel_intent,
       CASE WHEN failed_invoices > 0 AND has_cancel_intent = 1 THEN 'high'
            WHEN failed_invoices > 0 OR has_cancel_intent = 1 THEN 'medium' ELSE 'low' END AS segment
FROM mart_customer_360
