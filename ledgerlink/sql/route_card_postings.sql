SELECT crnt_acct_trx_key, due_dt, sys_cd, acct_key, bank_id, kir_branch_id, contract_id, acct_id, trx_num, frst_acct_id, frst_acct_key, main_acct_id, prd_key, prd_type_cd, prd_id, subprd_id, trx_ts, trx_dt, acc_dt, chnl_cd, trx_cd, acc_type_num, short_title, title, acct_cur_cd, cur_cd, value_dt, trx_cur_rt, trx_amt_pln, trx_amt_cur, bal_amt_pln, bal_amt_cur, sender_acct_key, sender_acct_id, sender_orig_acct_id, sender_nm_address, receiver_acct_key, receiver_acct_id, receiver_orig_acct_id, receiver_nm_address, tech_etl_pkg_cd, tech_insert_id, tech_insert_ts, tech_acc_dt FROM {{classified_rows}} WHERE route = 'card'
