-- Every card-payment posting row of the run date with its match fields, whether a
-- card row exists on its account and value date, and its candidate counts: pass 1
-- under containment (n1) and under LIKE (n1_like), pass 2 and pass 3.
WITH cp AS MATERIALIZED (
  SELECT *, round(abs(trx_amt_pln), 0) AS amt, upper(trim(title, ' ')) AS ntitle,
         translate(title, ' -*#$,.%[]''"', '') AS stitle, row_number() OVER () AS cid
  FROM {{classified_rows}} WHERE route = 'card'
), ag AS MATERIALIZED ({{amount_groups}}),
tg AS MATERIALIZED ({{total_groups}}),
c AS (SELECT acct_key, trx_dt FROM card_trx WHERE due_dt = DATE '2021-10-31')
SELECT cp.*,
  EXISTS (SELECT 1 FROM c WHERE c.acct_key = cp.acct_key AND c.trx_dt = cp.value_dt) AS eligible,
  (SELECT count(*) FROM ag WHERE ag.acct_key = cp.acct_key AND ag.trx_dt = cp.value_dt
      AND ag.match_amount = cp.amt
      AND length(trim(ag.trx_city_nm, ' ')) > 0 AND contains(cp.ntitle, trim(ag.trx_city_nm, ' '))
      AND length(cp.stitle) > 0 AND contains(ag.max_stripped_address, cp.stitle)) AS n1,
  (SELECT count(*) FROM ag WHERE ag.acct_key = cp.acct_key AND ag.trx_dt = cp.value_dt
      AND ag.match_amount = cp.amt
      AND coalesce(cp.ntitle LIKE trim(ag.trx_city_nm, ' '), false)
      AND coalesce(ag.max_stripped_address LIKE cp.stitle, false)) AS n1_like,
  (SELECT count(*) FROM tg WHERE tg.acct_key = cp.acct_key AND tg.trx_dt = cp.value_dt
      AND tg.sum_amount = cp.amt) AS n2,
  (SELECT count(*) FROM ag WHERE ag.acct_key = cp.acct_key) AS n3
FROM cp
