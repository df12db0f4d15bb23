-- One row per loan and repayment of its customer; a loan without any has one row of its own.
SELECT l.customer_id, l.disb_date, l.tenure, l.loan_amount, l.loan_fee,
       r.date_time AS repayment_date, r.amount AS repayment_amount, r.repayment_type,
       CAST(timestampdiff(MICROSECOND, CAST(l.disb_date AS TIMESTAMP_NTZ), r.date_time) AS DOUBLE) / 86400000000D AS days_to_repayment,
       CASE WHEN l.loan_amount <= 500 THEN 'Small' WHEN l.loan_amount <= 1500 THEN 'Medium' WHEN l.loan_amount <= 2500 THEN 'Large' ELSE 'Extra Large' END AS loan_size_category,
       CASE WHEN r.date_time < CAST(date_add(l.disb_date, l.tenure) AS TIMESTAMP_NTZ) THEN 'Early'
            WHEN r.date_time = CAST(date_add(l.disb_date, l.tenure) AS TIMESTAMP_NTZ) THEN 'On Time' ELSE 'Late' END AS payment_status,
       date_format(r.date_time, 'yyyy-MM') AS repayment_month, date_format(l.disb_date, 'yyyy-MM') AS disbursement_month
FROM {database}.loans l LEFT JOIN {database}.repayments r ON r.customer_id = l.customer_id
