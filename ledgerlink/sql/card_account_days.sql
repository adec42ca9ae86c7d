SELECT acct_key, trx_dt, count(*) AS n_card_rows, count(DISTINCT dbc_key) AS n_cards,
       count(*) FILTER (WHERE dbc_key IS NULL) AS n_null_dbc
FROM {{pruned_card_rows}} GROUP BY acct_key, trx_dt
