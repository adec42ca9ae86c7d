WITH p AS (SELECT * FROM acct_postings WHERE due_dt = DATE '2021-10-31'),
c AS (SELECT * FROM card_trx WHERE due_dt = DATE '2021-10-31'),
pk AS (SELECT crnt_acct_trx_key, count(*) AS n FROM p GROUP BY 1),
ck AS (SELECT trx_key, count(*) AS n FROM c GROUP BY 1),
u AS ({{unknown_dimension_codes}})
SELECT * FROM (VALUES
  ('posting_repeated_key', (SELECT coalesce(sum(n), 0) FROM pk WHERE n >= 2)),
  ('posting_null_acct_key', (SELECT count(*) FROM p WHERE acct_key IS NULL)),
  ('posting_null_value_dt', (SELECT count(*) FROM p WHERE value_dt IS NULL)),
  ('posting_null_amount', (SELECT count(*) FROM p WHERE trx_amt_pln IS NULL)),
  ('posting_null_title', (SELECT count(*) FROM p WHERE title IS NULL)),
  ('posting_no_type', (SELECT coalesce(sum(n_rows), 0) FROM u WHERE dim = 'trx_type_dict')),
  ('posting_no_product', (SELECT coalesce(sum(n_rows), 0) FROM u WHERE dim = 'product_hierarchy')),
  ('card_repeated_key', (SELECT coalesce(sum(n), 0) FROM ck WHERE n >= 2)),
  ('card_null_dbc_key', (SELECT count(*) FROM c WHERE dbc_key IS NULL)),
  ('card_no_amount', (SELECT count(*) FROM c WHERE trx_stlmt_amt_pln IS NULL AND trx_src_amt_pln IS NULL)),
  ('dimension_overlap', (SELECT count(*) FROM {{dimension_version_overlaps}}))
) t(check_name, n_bad)
