SELECT * FROM {{operators/flat}} WHERE quantidade_t IS NOT NULL AND area_colhida_ha > 0
