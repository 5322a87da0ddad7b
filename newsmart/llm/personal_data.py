"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Runs on built-in SQL functions only. No pattern can match across a line end,
and all repetitions are possessive, so a scan takes time in proportion to the
text however its characters are arranged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmart.llm import spans

# Characters before a match in which words count as context.
CONTEXT_CHARS = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    doubled = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
    value = lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    step = lambda rest, c: (F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97).cast("int")
    return F.aggregate(moved, F.lit(0), step) == 1


# Characters of an account number by country, as registered for ISO 13616 or in use without registration.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?+[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test that every text with a match passes."""

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    holds: Callable[[Column], Column]
    score: float
    context: str


KINDS = [
    Kind(
        "email",
        lambda t: F.contains(t, F.lit("@")),
        # A match starts at the first character of a run, or where the match before it ended.
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        r"(?i)mail|contact|write",
    ),
    Kind(
        "ip",
        lambda t: t.rlike(r"[0-9]\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$"),
        0.6,
        r"(?i)\bip\b|address|host|server",
    ),
    Kind(
        "card",
        lambda t: t.rlike(r"(?:[0-9][ -]?){15}[0-9]"),
        r"[0-9](?:[ -]?[0-9])++",
        # Short-circuits: only numbers of the right length are summed.
        lambda m: F.when(F.length(_digits(m)).between(16, 19), _luhn(_digits(m))).otherwise(False),
        0.7,
        r"(?i)card|visa|credit|payment",
    ),
    Kind(
        "phone",
        lambda t: F.contains(t, F.lit("+")),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15),
        0.7,
        r"(?i)phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}"),
        # The country tells where a number ends, so words and numbers after it are left alone.
        f"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])",
        _mod_97,
        0.8,
        r"(?i)iban|account|bank",
    ),
]


def _proposed(text: Column, order: int, kind: Kind) -> Column:
    context = lambda piece: F.right(piece, F.lit(CONTEXT_CHARS)).rlike(kind.context)
    details = lambda match, piece: [
        F.lit(order).alias("kind_order"),
        F.lit(kind.name).alias("kind"),
        kind.holds(match).alias("holds"),
        (F.lit(kind.score) + F.when(context(piece), (1 - kind.score) / 2).otherwise(0.0)).alias("score"),
    ]
    found = spans.matches(text, F.lit(kind.pattern), details)
    return F.coalesce(F.when(kind.hint(text), found), F.array())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Confirmed spans of personal data in each ``text``.

    Returns the other columns of ``docs`` and ``found``: an array of (``kind``,
    ``start``, ``end``, ``score``), by kind in the order of ``KINDS``, then by
    start. Positions count code points from 0, ends are exclusive. A null text
    counts as empty and has no spans; repeated rows each give their own row. A
    column named ``found`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "found")]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("others"), F.coalesce("text", F.lit("")).alias("text"))
    proposed = F.concat(*[_proposed(F.col("text"), i, kind) for i, kind in enumerate(KINDS)])
    rows = numbered.select("row", "others", F.explode_outer(proposed).alias("p")).select("row", "others", "p.*")
    rows = spans.placed(rows, "row", "kind_order")
    # A row without matches stays as one that does not hold.
    span = F.when(F.col("holds"), F.struct("kind_order", "start", "end", "kind", "score"))
    found = rows.groupBy("row").agg(F.first("others").alias("others"), F.sort_array(F.collect_list(span)).alias("found"))
    plain = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return found.select("others.*", plain.alias("found"))
