"""Row-level security: restrict a star schema to the states a dashboard account may access."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cropstar.operators.star import Star


def apply_row_level_security(star: Star, grants: DataFrame, account: str) -> Star:
    """Filter places and their facts to the states (``uf``) granted to an account (``usuario``).

    Accounts and states are matched exactly, and an account without grants gets no places or facts. The crop
    and year dimensions are not filtered. This only filters data; it does not perform authentication.
    """
    granted_states = grants.filter(col("usuario") == account).select("uf")
    places = star.places.join(granted_states, "uf", "left_semi").select(
        *star.places.columns
    )
    return replace(
        star, places=places, facts=star.facts.join(places, "sk_municipio", "left_semi")
    )
