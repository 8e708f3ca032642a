SELECT * FROM clean_purchase_docs
