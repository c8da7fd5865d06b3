"""State and region lookups. States are derived from municipality codes because names are unreliable."""

from pyspark.sql import Column
from pyspark.sql.functions import floor

from cropstar.functions.text import look_up

# The official two-digit codes of the Brazilian states, by region.
STATES_BY_REGION = {
    "N": {11: "RO", 12: "AC", 13: "AM", 14: "RR", 15: "PA", 16: "AP", 17: "TO"},
    "NE": {
        21: "MA",
        22: "PI",
        23: "CE",
        24: "RN",
        25: "PB",
        26: "PE",
        27: "AL",
        28: "SE",
        29: "BA",
    },
    "SE": {31: "MG", 32: "ES", 33: "RJ", 35: "SP"},
    "S": {41: "PR", 42: "SC", 43: "RS"},
    "CO": {50: "MS", 51: "MT", 52: "GO", 53: "DF"},
}
STATES = {
    code: state
    for states in STATES_BY_REGION.values()
    for code, state in states.items()
}
REGIONS = {
    state: region
    for region, states in STATES_BY_REGION.items()
    for state in states.values()
}

# A municipality code is the state code followed by five digits.
CODES_PER_STATE = 100_000


def state_code(municipality_code: Column) -> Column:
    """Extract the state prefix of a municipality code without validating it."""
    return floor(municipality_code / CODES_PER_STATE)


def derive_state(municipality_code: Column) -> Column:
    """Return the two-letter state abbreviation for a municipality code, or null if unknown."""
    return look_up(state_code(municipality_code), STATES)


def derive_region(state: Column) -> Column:
    """Return the region for a two-letter state abbreviation, or null if unknown."""
    return look_up(state, REGIONS)
