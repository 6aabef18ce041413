"""Section vocabulary of history logs and tech dumps.

Matching is exact and case-sensitive, with no trimming. Both parsers accept a
custom :class:`Vocabulary`, which is the only extension point of the format.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Section type keywords, each with the subtype keywords it accepts.
SECTION_SUBTYPES: dict[str, tuple[str, ...]] = {
    "SOLID": ("INPUT", "OUTPUT"),
    "FLUID": ("INPUT", "OUTPUT"),
    "KILLS": ("INPUT", "OUTPUT"),
    "BUILD": ("INPUT", "OUTPUT"),
    "LAUNCHED": (),
    "ROCKETS": (),
    "EVOLUTION": (),
    "RESEARCH": ("COMPLETED", "PREREQUISITE"),
    "UNLOCKED": ("RECIPE", "SOLID", "FLUID", "GIVEN_ITEM", "TURRET_ATTACK", "GUN_SPEED", "OTHERS"),
}

# Legacy section markers, each with the (type, subtype) it stands for.
LEGACY_MARKERS: dict[str, tuple[str, str]] = {
    "RESEARCHED": ("RESEARCH", "COMPLETED"),
    "unlocked-items": ("UNLOCKED", "SOLID"),
    "unlocked-fluids": ("UNLOCKED", "FLUID"),
    "prerequisites-researches": ("RESEARCH", "PREREQUISITE"),
}

# Types whose subtypes are exactly INPUT and OUTPUT: the flow families.
FLOW_FAMILIES: tuple[str, ...] = ("SOLID", "FLUID", "KILLS", "BUILD")
FLOW_SUBTYPES: tuple[str, ...] = ("INPUT", "OUTPUT")

# Unlock subtype spellings that mean "item given"; the parser writes the first.
GIFT_SUBTYPES: tuple[str, ...] = ("GIVEN_ITEM", "ITEM_GIVEN")


@dataclass(frozen=True)
class Vocabulary:
    """Type keywords with their subtypes, plus legacy markers."""

    subtypes: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(SECTION_SUBTYPES))
    markers: dict[str, tuple[str, str]] = field(default_factory=lambda: dict(LEGACY_MARKERS))

    @property
    def types(self) -> list[str]:
        return list(self.subtypes)

    def marker_type(self, token: Column) -> Column:
        """Type set by a legacy marker token, else null."""
        return self._marker_part(token, 0)

    def marker_subtype(self, token: Column) -> Column:
        """Subtype set by a legacy marker token, else null."""
        return self._marker_part(token, 1)

    def _marker_part(self, token: Column, i: int) -> Column:
        out = None
        for marker, pair in self.markers.items():
            out = (F.when if out is None else out.when)(token == F.lit(marker), F.lit(pair[i]))
        return F.lit(None).cast("string") if out is None else out

    def is_type(self, token: Column) -> Column:
        return token.isin(self.types)

    def is_subtype_of(self, token: Column, data_type: Column) -> Column:
        """True when token is a subtype keyword of data_type (false when data_type is null)."""
        by_subtypes: dict[tuple[str, ...], list[str]] = {}
        for typ, subs in self.subtypes.items():
            if subs:
                by_subtypes.setdefault(tuple(subs), []).append(typ)
        cond = F.lit(False)
        for subs, typs in by_subtypes.items():
            cond = cond | (F.coalesce(data_type.isin(typs), F.lit(False)) & token.isin(list(subs)))
        return cond


DEFAULT_VOCABULARY = Vocabulary()


def read_vocabulary(path: str) -> Vocabulary:
    """The built-in vocabulary with the additions of a JSON file.

    The file may hold ``subtypes`` (type: list of subtypes) and ``markers`` (marker: [type, subtype]).
    """
    with open(path, encoding="utf-8") as f:
        more = json.load(f)
    subtypes = {t: tuple(subs) for t, subs in more.get("subtypes", {}).items()}
    return Vocabulary(SECTION_SUBTYPES | subtypes, LEGACY_MARKERS | {m: (t, sub) for m, (t, sub) in more.get("markers", {}).items()})

# Also reads the figures that have no subtype of their own, and a misspelt marker of prerequisites.
FIGURES_VOCABULARY = Vocabulary(
    markers=LEGACY_MARKERS
    | {
        "prerequisite_researches": ("RESEARCH", "PREREQUISITE"),
        "ROCKETS": ("ROCKETS", "None"),
        "LAUNCHED": ("LAUNCHED", "None"),
        "EVOLUTION": ("EVOLUTION", "None"),
    }
)
