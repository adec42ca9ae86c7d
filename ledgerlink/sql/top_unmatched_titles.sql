WITH g AS (
  SELECT upper(trim(title, ' ')) AS norm_title, count(*) AS n_rows FROM {{reconcile}}
  WHERE outcome IN ('ambiguous', 'unmatched', 'no_card_activity') AND title IS NOT NULL GROUP BY 1
), r AS (SELECT row_number() OVER (ORDER BY n_rows DESC, norm_title) AS rank, norm_title, n_rows FROM g)
SELECT rank, norm_title, n_rows FROM r WHERE rank <= 20
