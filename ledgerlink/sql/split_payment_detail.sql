WITH l AS ({{reconcile}}), tg AS ({{total_groups}})
SELECT l.crnt_acct_trx_key, l.acct_key, tg.trx_dt AS g_trx_dt, tg.dbc_key AS g_dbc_key,
       tg.n_card_rows, tg.sum_amount
FROM l JOIN tg
  ON tg.acct_key = l.acct_key AND tg.trx_dt = l.value_dt
 AND tg.sum_amount = round(abs(l.trx_amt_pln), 0)
 AND tg.mcc_cd IS NOT DISTINCT FROM l.mcc_cd AND tg.dbc_key IS NOT DISTINCT FROM l.dbc_key
 AND tg.dbc_id IS NOT DISTINCT FROM l.dbc_id AND tg.trx_country_cd IS NOT DISTINCT FROM l.trx_country_cd
 AND tg.trx_city_nm IS NOT DISTINCT FROM l.trx_city_nm AND tg.chnl_cd IS NOT DISTINCT FROM l.dbc_chnl_cd
WHERE l.outcome = 'pass2'
