SELECT * FROM acct_postings WHERE due_dt = DATE '2021-10-31'
