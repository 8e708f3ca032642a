SELECT * EXCLUDE (created_date) FROM dim_product
