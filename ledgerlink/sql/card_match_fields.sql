SELECT trx_key, acct_key, trx_dt, dbc_key,
       round(abs(coalesce(trx_stlmt_amt_pln, trx_src_amt_pln, 0)), 0) AS match_amount,
       trim(trx_city_nm, ' ') AS trimmed_city, translate(trx_address_nm, ' -*#$,.%[]''"', '') AS stripped_address
FROM card_trx WHERE due_dt = DATE '2021-10-31'
