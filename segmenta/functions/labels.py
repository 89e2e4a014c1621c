"""Position codes: display labels and ground-truth role groups.

All lookups are exact: case, spaces and Unicode count, and a null code matches nothing.
They are built as map literals so that Catalyst folds them into the plan and they stay
inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_DEFINED = "NotDefined"

# Position code -> display label (Italian). "Attaczante destro" is spelt as in the source data.
POSITION_LABELS = {
    "GK": "Portiere",
    "LB": "Terzino Sinistro",
    "CB": "Difensore centrale",
    "RB": "Terzino destro",
    "CDM": "Centrocampista difensivo",
    "CM": "Centrocampista",
    "CAM": "Centrocampista offensivo",
    "LM": "Esterno sinistro",
    "LW": "Ala sinistra",
    "LF": "Attaccante sinistro",
    "RM": "Esterno destro",
    "RW": "Ala destra",
    "RF": "Attaczante destro",
    "CF": "Seconda punta",
    "ST": "Attaccante",
    "RWB": "Mediano destro",
    "LWB": "Mediano sinistro",
}

KNOWN_CODES = list(POSITION_LABELS)

# Coarse ground-truth roles: 0 goalkeepers, 1 defenders, 2 midfielders, 3 attackers.
COARSE_ROLES = {
    0: ["GK"],
    1: ["LB", "RB", "CB"],
    2: ["CDM", "LM", "RM", "CM", "CAM", "LWB", "RWB"],
    3: ["LW", "LF", "RW", "RF", "CF", "ST"],
}

COARSE_ROLE_NAMES = {0: "goalkeepers", 1: "defenders", 2: "midfielders", 3: "attackers"}

# Fine roles merge left and right variants of the same position.
FINE_ROLES = {
    0: ["GK"],
    1: ["CB"],
    2: ["LB", "RB"],
    3: ["CDM"],
    4: ["CM"],
    5: ["CAM"],
    6: ["LM", "RM"],
    7: ["LWB", "RWB"],
    8: ["CF"],
    9: ["ST"],
    10: ["LW", "RW"],
    11: ["LF", "RF"],
}

# Hand-made pairing of roles with the k = 4 clusters used by the recall report.
FIXED_ROLE_PAIRING = {"attackers": 0, "goalkeepers": 1, "midfielders": 2, "defenders": 3}


def _map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def recode_label(code: Column, labels: dict[str, str] | None = None,
                 default: str = NOT_DEFINED) -> Column:
    """Display label of a position code; unknown, padded, lower-case or null codes give ``default``."""
    return F.coalesce(F.try_element_at(_map_literal(labels or POSITION_LABELS), code), F.lit(default))


def invert_taxonomy(taxonomy: dict[int, list[str]]) -> dict[str, int]:
    return {code: group for group, codes in taxonomy.items() for code in codes}


def role_group(code: Column, taxonomy: dict[int, list[str]] | None = None) -> Column:
    """Role group id of an exact position code, or null when the code is in no group."""
    return F.try_element_at(_map_literal(invert_taxonomy(taxonomy or COARSE_ROLES)), code).cast("int")


def label_role(taxonomy: dict[int, list[str]], labels: dict[str, str] | None = None) -> dict[str, int]:
    """Role group of each display label (labels of known codes are one-to-one with codes)."""
    labels = labels or POSITION_LABELS
    return {labels[code]: group for code, group in invert_taxonomy(taxonomy).items()}
