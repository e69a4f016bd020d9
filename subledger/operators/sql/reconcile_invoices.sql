WITH billed AS (SELECT * FROM billing_events WHERE event_name = 'invoice_created' AND invoice_id IS NOT NULL),
paid AS (SELECT * FROM payment_events WHERE invoice_id IS NOT NULL),
outcomes AS (
    SELECT invoice_id, event_name FROM paid WHERE event_name IN ('payment_succeeded', 'payment_failed')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts DESC, event_id DESC) = 1),
amounts AS (SELECT invoice_id, amount_usd FROM billed UNION ALL SELECT invoice_id, amount_usd FROM paid),
base AS (
    SELECT invoice_id, CAST(amount_usd AS DECIMAL(12, 2)) AS amount_usd, trim(lower(final_status), ' ') AS status
    FROM base_invoices_payments WHERE invoice_id IS NOT NULL)
SELECT DISTINCT invoice_id, 'not_in_base' AS issue, CAST(NULL AS DECIMAL(12, 2)) AS amount_usd
FROM amounts WHERE invoice_id NOT IN (SELECT invoice_id FROM base)
UNION ALL SELECT invoice_id, 'not_billed', amount_usd FROM base WHERE invoice_id NOT IN (SELECT invoice_id FROM billed)
UNION ALL SELECT invoice_id, 'billed_again', amount_usd FROM base
    WHERE invoice_id IN (SELECT invoice_id FROM billed GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT invoice_id, 'amount_differs', amount_usd FROM base b
    WHERE EXISTS (SELECT 1 FROM amounts a WHERE a.invoice_id = b.invoice_id AND a.amount_usd <> b.amount_usd)
UNION ALL SELECT invoice_id, 'no_outcome', amount_usd FROM base WHERE invoice_id NOT IN (SELECT invoice_id FROM outcomes)
UNION ALL SELECT invoice_id, 'outcome_differs', amount_usd FROM base JOIN outcomes USING (invoice_id)
    WHERE status IN ('succeeded', 'failed') AND event_name <> 'payment_' || status
