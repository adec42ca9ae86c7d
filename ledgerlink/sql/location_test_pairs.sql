WITH cc AS MATERIALIZED ({{card_candidates}}), ag AS MATERIALIZED ({{amount_groups}})
SELECT cc.crnt_acct_trx_key, ag.acct_key, ag.trx_dt, ag.mcc_cd, ag.dbc_key, ag.dbc_id, ag.trx_country_cd,
       ag.trx_city_nm, ag.chnl_cd, ag.match_amount,
       coalesce(length(trim(ag.trx_city_nm, ' ')) > 0 AND contains(cc.ntitle, trim(ag.trx_city_nm, ' ')), false) AS city_ok,
       coalesce(length(cc.stitle) > 0 AND contains(ag.max_stripped_address, cc.stitle), false) AS address_ok,
       coalesce(cc.ntitle LIKE trim(ag.trx_city_nm, ' '), false)
         AND coalesce(ag.max_stripped_address LIKE cc.stitle, false) AS like_ok
FROM cc JOIN ag ON ag.acct_key = cc.acct_key AND ag.trx_dt = cc.value_dt AND ag.match_amount = cc.amt
