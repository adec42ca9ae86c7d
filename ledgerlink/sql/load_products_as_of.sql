SELECT * FROM product_hierarchy WHERE start_dt <= DATE '2021-10-31' AND end_dt >= DATE '2021-10-31'
