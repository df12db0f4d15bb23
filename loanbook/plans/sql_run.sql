-- The six summary queries of the SQL run, over stored tables `loans` and `repayments`.
-- Statements are separated by separator lines; each starts with a comment naming it.
-- Money and rates are rounded to 2 places, half away from zero.

-- fee_structure
SELECT tenure,
       COUNT(*) AS loan_count,
       signum(AVG(loan_amount)) * floor(abs(AVG(loan_amount)) * 100 + 0.5) / 100 AS avg_loan_amount,
       signum(MIN(loan_amount)) * floor(abs(MIN(loan_amount)) * 100 + 0.5) / 100 AS min_loan_amount,
       signum(MAX(loan_amount)) * floor(abs(MAX(loan_amount)) * 100 + 0.5) / 100 AS max_loan_amount,
       signum(AVG(try_divide(loan_fee, loan_amount) * 100))
         * floor(abs(AVG(try_divide(loan_fee, loan_amount) * 100)) * 100 + 0.5) / 100 AS effective_interest_rate
FROM loans
GROUP BY tenure
ORDER BY tenure
-- next
-- daily_volume
SELECT disb_date AS disbursement_date,
       COUNT(*) AS num_loans,
       signum(SUM(loan_amount)) * floor(abs(SUM(loan_amount)) * 100 + 0.5) / 100 AS total_loan_volume,
       signum(SUM(loan_fee)) * floor(abs(SUM(loan_fee)) * 100 + 0.5) / 100 AS total_fee_revenue
FROM loans
GROUP BY disb_date
ORDER BY disbursement_date
-- next
-- borrowing_frequency
WITH borrowers AS (SELECT count(*) AS loans_per_customer FROM loans GROUP BY customer_id)
SELECT loans_per_customer, count(*) AS customer_count FROM borrowers GROUP BY ALL ORDER BY loans_per_customer
-- next
-- repayments_by_type
SELECT repayment_type,
       COUNT(*) AS repayment_count,
       signum(SUM(amount)) * floor(abs(SUM(amount)) * 100 + 0.5) / 100 AS total_repaid,
       signum(AVG(amount)) * floor(abs(AVG(amount)) * 100 + 0.5) / 100 AS avg_repayment_amount
FROM repayments
GROUP BY repayment_type
-- next
-- monthly_collections
SELECT substr(CAST(rep_month AS STRING), 1, 4) AS year,
       substr(CAST(rep_month AS STRING), 5, 2) AS month,
       COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(*) AS repayment_count,
       signum(SUM(amount)) * floor(abs(SUM(amount)) * 100 + 0.5) / 100 AS total_repaid
FROM repayments
GROUP BY 1, 2
ORDER BY year, month
-- next
-- outstanding_summary
-- Every copy of a loan is set against all that its customer has paid.
WITH received AS (SELECT customer_id, sum(CAST(amount AS DECIMAL(18, 2))) AS total FROM repayments GROUP BY customer_id),
copies AS (
  SELECT customer_id, CAST(loan_amount AS DECIMAL(18, 2)) AS principal, CAST(loan_fee AS DECIMAL(18, 2)) AS fee, disb_date, count(*) AS n
  FROM loans GROUP BY ALL
),
open AS (
  SELECT CAST(principal - n * coalesce(total, 0) AS DOUBLE) AS gap FROM copies LEFT JOIN received USING (customer_id)
  WHERE n * coalesce(total, 0) < principal + fee
)
SELECT count(*) AS outstanding_loans,
       signum(sum(gap)) * floor(abs(sum(gap)) * 100 + 0.5) / 100 AS total_outstanding_amount,
       signum(avg(gap)) * floor(abs(avg(gap)) * 100 + 0.5) / 100 AS avg_outstanding_per_loan
FROM open
