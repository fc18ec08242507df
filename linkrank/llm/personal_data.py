"""Find personal data: patterns propose spans, checksums and nearby words confirm them.

Everything is a column expression.  ``regexp_extract_all`` gives the matches of a
pattern and ``split`` the text between them, so the lengths of both give every
match's place, and the text on either side its context.

The patterns match as plain leftmost search does, but start only where a match
can start and never step back, so that long runs of digits or letters take time
in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.4


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check used for card numbers."""
    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    digits = F.split(F.reverse(digits_of(match)), "")
    digits = F.filter(digits, lambda c: c != "")
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Whether an account number passes the mod-97 check of IBANs."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.filter(F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), ""), lambda c: c != "")

    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(turned, F.lit(0), add) == 1


def _between(n: Column, low: int, high: int) -> Column:
    return (n >= low) & (n <= high)


def _address_parts(match: Column) -> Column:
    fits = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return F.forall(F.split(match, r"\."), lambda part: part.rlike(fits))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is text without which the pattern can't match, ``score`` the trust
    in a match that passes ``check``; one of ``words`` nearby adds to it.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    words: str
    score: float
    needs: str = ""


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write", 0.6, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, "ip|address|host|server", 0.5, "."),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
         lambda m: _between(F.length(digits_of(m)), 16, 19) & passes_luhn(m), "card|visa|credit|payment", 0.6),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: _between(F.length(digits_of(m)), 8, 15),
         "phone|call|tel|mobile|fax", 0.5, "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         passes_mod_97, "iban|account|bank|transfer", 0.6),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)"),
         "ssn|social security|taxpayer", 0.3, "-"),
)

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Appending to an array copies it, so long arrays are summed up in parts of this size.
PART = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for all places that use it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _short_running_sum(numbers: Column) -> Column:
    def add(sums: Column, x: Column) -> Column:
        return F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + x))

    return F.aggregate(numbers, F.array().cast("array<int>"), add)


def running_sum(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them, in about linear time."""

    def joined(parts: Column) -> Column:
        totals = _short_running_sum(F.transform(parts, lambda p: F.coalesce(F.get(p, F.size(p) - 1), F.lit(0))))
        return _with(totals, lambda before: F.flatten(F.transform(
            parts, lambda p, i: _with(F.coalesce(F.get(before, i - 1), F.lit(0)), lambda start: F.transform(p, lambda x: x + start))
        )))

    def split(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(PART))
        return F.transform(starts, lambda i: _short_running_sum(F.slice(all_numbers, i, F.lit(PART))))

    return _with(_with(numbers, split), joined)


def spans_of(kind: Kind, text: str) -> Column:
    """The spans of one kind, in order: code points from ``start`` up to ``end``."""
    pattern, none = F.lit(kind.pattern), F.array().cast(SPANS)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))

    def span(x: Column) -> Column:
        near = F.lower(F.concat(F.right(x["before"], F.lit(CONTEXT)), F.lit(" "), F.left(x["after"], F.lit(CONTEXT))))
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.words})"), CONTEXT_BONUS).otherwise(0.0))
        found = F.struct(
            F.lit(kind.name).alias("kind"), (x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), score.alias("score")
        )
        return F.when(kind.check(x["match"]) & (score >= MIN_SCORE), found)

    def placed(found: Column) -> Column:
        ends = running_sum(F.transform(found["match"], lambda m, i: F.length(m) + F.length(F.get(found["between"], i))))
        return F.array_compact(F.transform(F.arrays_zip(
            found["between"].alias("before"), found["match"].alias("match"),
            F.slice(found["between"], F.lit(2), F.size(found["match"])).alias("after"), ends.alias("end"),
        ), lambda x: F.when(x["match"].isNotNull(), span(x)))).cast(SPANS)

    found = _with(F.struct(F.split(text, kind.pattern, -1).alias("between"), matches.alias("match")), placed)
    possible = F.contains(F.col(text), F.lit(kind.needs)) if kind.needs else F.lit(True)
    return F.when(possible & (F.regexp_instr(text, pattern) > 0), found).otherwise(none)


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document and its ``spans`` of personal data.

    Spans are ordered by kind (as in ``KINDS``), then place; spans of different
    kinds may overlap.  A null or empty text has none.  Every row gives a row,
    repeated ones too.
    """
    text = docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return text.select("row.*", F.concat(*[spans_of(kind, "text") for kind in KINDS]).alias("spans"))
