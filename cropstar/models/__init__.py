"""Statistical models for the panel data. Spark aggregates the fact rows; NumPy only handles bounded-size inputs."""
