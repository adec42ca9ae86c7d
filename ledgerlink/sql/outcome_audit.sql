WITH r AS (
  SELECT crnt_acct_trx_key, outcome FROM {{reconcile}}
  UNION ALL
  SELECT crnt_acct_trx_key, route FROM {{classified_rows}} WHERE route IN ('technical', 'unclassified')
), o AS (
  SELECT * FROM (VALUES ('passthrough'), ('technical'), ('unclassified'), ('no_card_activity'), ('pass1'),
                        ('pass2'), ('pass3'), ('ambiguous'), ('unmatched')) t(outcome)
)
SELECT o.outcome, count(r.outcome) AS n_rows, count(DISTINCT r.crnt_acct_trx_key) AS n_keys
FROM o LEFT JOIN r ON r.outcome = o.outcome GROUP BY o.outcome
