-- The redelivery book by desk and status: how many records and loans, and their
-- face amount in dollars (it is stored in thousands).
SELECT
    Management,
    Pool_Status,
    Type_Dimension,
    count(*) AS n_records,
    count(DISTINCT regexp_replace(Loan_Number, '^\\s+|\\s+$', '')) AS n_loans,
    sum(Face_Amount * 1000) AS face_dlr
FROM pipe_set
GROUP BY Management, Pool_Status, Type_Dimension
