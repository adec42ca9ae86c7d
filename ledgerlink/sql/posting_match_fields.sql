SELECT crnt_acct_trx_key, acct_key, value_dt, round(abs(trx_amt_pln), 0) AS match_amount,
       upper(trim(title, ' ')) AS norm_title, translate(title, ' -*#$,.%[]''"', '') AS stripped_title
FROM {{classified_rows}} WHERE route = 'card'
