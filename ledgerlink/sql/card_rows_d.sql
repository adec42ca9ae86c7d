-- Card rows of 2021-10-31 with their match fields.
SELECT *, round(abs(coalesce(trx_stlmt_amt_pln, trx_src_amt_pln, 0)), 0) AS amt,
       translate(trx_address_nm, ' -*#$,.%[]''"', '') AS saddr
FROM card_trx WHERE due_dt = DATE '2021-10-31'
