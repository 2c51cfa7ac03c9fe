SELECT sk_id_curr,
    count(*) FILTER (credit_type IN (
        'Car loan', 'Loan for the purchase of equipment', 'Mortgage', 'Real estate loan',
        'Loan for purchase of shares (margin lending)'
    )) AS sec_loan_count,
    count(*) FILTER (credit_type IN (
        'Another type of loan', 'Cash loan (non-earmarked)', 'Consumer credit', 'Credit card',
        'Interbank credit', 'Loan for business development',
        'Loan for working capital replenishment', 'Microloan', 'Mobile operator loan',
        'Unknown type of loan'
    )) AS unsec_loan_count
FROM bureau
GROUP BY sk_id_curr
