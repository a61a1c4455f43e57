"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), F.lit(0))


def _luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn checksum."""
    values = F.transform(
        F.reverse(_digits(text)),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)))
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v) % 10 == 0


def _mod97(text: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    signs = F.regexp_extract_all(text, F.lit("[A-Z0-9]"), F.lit(0))
    turned = F.concat(F.slice(signs, 5, 40), F.slice(signs, 1, 4))
    return F.aggregate(
        turned, F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + c.cast("int")) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is that of a confirmed span, ``context`` the words that add
    CONTEXT_SCORE when they stand shortly before it.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


#: Patterns start only where a run of their signs starts and never back off, so scans are linear in the text.
KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write to"),
    Kind("ip",
         r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*+(?:[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])?(?:\.|$)){4}$"),
         0.6, r"\bip\b|address|host|server"),
    Kind("card",
         r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
         _luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone",
         r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.size(_digits(m)).between(9, 15), 0.8, "phone|call|tel|mobile"),
    Kind("iban",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
         r"(?![A-Za-z0-9])",
         _mod97, 0.8, "iban|account|bank"),
    Kind("ssn",
         r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, r"\bssn\b|social security"),
)
CONTEXT_SCORE = 0.2
CONTEXT_LENGTH = 40


def _spans(text: Column, kind: Kind) -> Column:
    """array<struct<start, end, score>> of one kind's confirmed matches, in code points, end exclusive."""
    pattern = F.lit(kind.pattern)
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_LENGTH))).rlike(kind.context)
        score = F.when(near, kind.score + CONTEXT_SCORE).otherwise(kind.score)
        span = F.struct(start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        # The last gap has no match after it.
        kept = F.when(piece["match"].isNotNull() & kind.confirmed(piece["match"]), F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(kept, state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,score:double>>)")
                     .alias("spans"))
    found = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(start["spans"])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one array column per kind, named as in KINDS: array<struct<start, end, score>>.

    Matches of a kind are leftmost and do not overlap; those that fail the
    kind's check are dropped. Positions count code points and the end is
    exclusive. Different kinds may overlap. A null text counts as empty and has
    no spans. All of it is column expressions on the row at hand: no shuffle,
    and a long text costs its length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({kind.name: _spans(text, kind) for kind in KINDS})


def listed_spans(kinds: list[str], least: dict[str, float] | None = None) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, comma-joined; ``least`` is the lowest score listed per kind."""
    least = least or {}

    def listed(kind: str) -> Column:
        kept = F.filter(kind, lambda s: s["score"] >= least.get(kind, 0.0))
        return F.transform(kept, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.concat_ws(",", *map(listed, kinds))
