SELECT * FROM {{operators/flat}} QUALIFY ano IN (min(ano) OVER (), max(ano) OVER ())
