SELECT 'postings' AS feed, CAST(date_diff('day', value_dt, due_dt) AS BIGINT) AS lag_days, count(*) AS n_rows
FROM acct_postings WHERE value_dt IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'cards', CAST(date_diff('day', trx_dt, due_dt) AS BIGINT), count(*)
FROM card_trx WHERE trx_dt IS NOT NULL GROUP BY 2
