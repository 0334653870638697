"""Deterministic display names for transponders that have none."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# First names handed out to unregistered transponders.
FIRST_NAMES = [
    "Anna", "Bram", "Chloe", "Daan", "Emma", "Finn", "Greta", "Hugo", "Ines", "Jules",
    "Kato", "Lars", "Mila", "Noah", "Olivia", "Pieter", "Quinten", "Roos", "Sander", "Tess",
    "Ugo", "Vera", "Wout", "Xander", "Yara", "Zoe", "Arne", "Britt", "Cas", "Dina",
    "Elias", "Fien", "Gijs", "Hanne", "Ivo", "Jana", "Kobe", "Lotte", "Milan", "Nina",
    "Oscar", "Pia", "Rik", "Sara", "Tom", "Ula", "Victor", "Wiebke", "Yannick", "Zita",
]


def pseudonym(transponder_id) -> Column:
    """A first name chosen by the md5 of the id: the same id always gets the same name.

    md5 keeps the choice reproducible in any engine, unlike Spark's internal hashes.
    """
    transponder_id = F.col(transponder_id) if isinstance(transponder_id, str) else transponder_id
    bucket = F.pmod(
        F.conv(F.substring(F.md5(transponder_id), 1, 8), 16, 10).cast("long"),
        F.lit(len(FIRST_NAMES)),
    )
    names = F.array(*[F.lit(n) for n in FIRST_NAMES])
    return F.element_at(names, (bucket + 1).cast("int"))


def pseudonym_sql(column: str) -> str:
    """The same choice as :func:`pseudonym`, as a DuckDB expression."""
    names = ", ".join(f"'{n}'" for n in FIRST_NAMES)
    return (
        f"([{names}])[(('0x' || substr(md5({column}), 1, 8))::BIGINT % {len(FIRST_NAMES)}) + 1]"
    )
