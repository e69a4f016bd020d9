SELECT CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE final_status = 'failed') AS BIGINT) AS failed,
       CASE WHEN count(*) > 0
            THEN round_even(CAST(count(*) FILTER (WHERE final_status = 'failed') AS DOUBLE) / count(*), 3) END
           AS failure_rate
FROM base_invoices_payments
