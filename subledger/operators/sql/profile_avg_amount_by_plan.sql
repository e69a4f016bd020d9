SELECT plan_id,
       CASE WHEN count(amount_usd) > 0
            THEN CAST(round_even(CAST(sum(amount_usd) AS DECIMAL(38,2)) / count(amount_usd), 2) AS DOUBLE) END
           AS avg_amount_usd
FROM base_invoices_payments WHERE plan_id IS NOT NULL GROUP BY plan_id
