SELECT warehouse_id, warehouse_name, is_default FROM dim_warehouse
