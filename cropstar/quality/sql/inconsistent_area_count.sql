SELECT count(*) AS n FROM {{operators/cells}} WHERE area_colhida_ha > area_plantada_ha
