-- Distinct loans of the sale table: the population later jobs study.
SELECT DISTINCT LoanID AS LoanId
FROM pbo_sale
WHERE LoanID IS NOT NULL
