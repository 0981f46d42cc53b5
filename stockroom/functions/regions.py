"""The fixed state-to-region map of the sales organisation."""

from __future__ import annotations

from pyspark.sql import functions as F

# Sales regions and their member states (50 states and DC); 51 entries in all.
REGION_STATES = {
    "Midwest": "IA IL IN MI MN MO OH WI",
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Plains": "KS ND NE OK SD",
    "Southeast": "AL DC DE FL GA KY MD MS NC SC TN VA WV",
    "Southwest": "AZ CO NM NV TX UT",
    "West": "AK AR CA HI ID LA MT OR WA WY",
}


def region_pairs(mapping: dict[str, str] | None = None) -> list[tuple[str, str]]:
    mapping = REGION_STATES if mapping is None else mapping
    return [(state, region) for region, states in mapping.items() for state in states.split()]


def mapped_region(state_col, mapping: dict[str, str] | None = None):
    """A column expression giving the mapped region of a state code, or NULL.

    The map is a bounded literal, so this needs no join at all.
    """
    col = F.col(state_col) if isinstance(state_col, str) else state_col
    flat = []
    for state, region in region_pairs(mapping):
        flat += [F.lit(state), F.lit(region)]
    return F.create_map(*flat)[col]
