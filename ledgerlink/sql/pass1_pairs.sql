WITH cc AS MATERIALIZED ({{card_candidates}}), ag AS MATERIALIZED ({{amount_groups}})
SELECT cc.crnt_acct_trx_key, ag.acct_key AS g_acct_key, ag.trx_dt AS g_trx_dt, ag.mcc_cd AS g_mcc_cd, ag.dbc_key AS g_dbc_key, ag.dbc_id AS g_dbc_id, ag.trx_country_cd AS g_trx_country_cd, ag.trx_city_nm AS g_trx_city_nm, ag.chnl_cd AS g_chnl_cd, ag.match_amount AS g_match_amount
FROM cc LEFT JOIN ag
  ON ag.acct_key = cc.acct_key AND ag.trx_dt = cc.value_dt AND ag.match_amount = cc.amt
 AND length(trim(ag.trx_city_nm, ' ')) > 0 AND contains(cc.ntitle, trim(ag.trx_city_nm, ' '))
 AND length(cc.stitle) > 0 AND contains(ag.max_stripped_address, cc.stitle)
WHERE cc.eligible
