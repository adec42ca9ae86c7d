SELECT * FROM {{reconcile}} WHERE outcome = 'passthrough'
