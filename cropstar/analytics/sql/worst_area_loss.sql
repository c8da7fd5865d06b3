SELECT * EXCLUDE (position) FROM {{analytics/area_loss_by_state_product_year}} WHERE position = 1
