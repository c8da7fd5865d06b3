"""Reports on the star schema. Most take ``flat``, the fact table joined to its dimensions (``Star.flat``).

Municipality cardinality grows with the data, while that of states, crops and years is bounded. Reports therefore
aggregate first, with map-side partial aggregation, and use plain window functions only over states, crops and
years. Any ordering of municipalities uses ``cropstar.operators.ordering``.
"""
