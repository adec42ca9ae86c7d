SELECT * FROM card_trx WHERE due_dt = DATE '2021-10-31'
