"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for bank
accounts) and digit counts confirm them, and words just before a span adjust
its score.  Spans of the basic kinds always stay; bank accounts and national
phone numbers count only with a score of ``LEAST_SCORE`` or more.

Positions come from splitting a text at a pattern: the lengths of the pieces
and matches before a match add up to its start.  Patterns are possessive and
anchored to the start of a run, so long runs of one kind of character take
linear time.  Spans are gathered in chunks, as adding to a long array copies it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.6

# Characters before a span in which context words count, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3


# Spans gathered, or masked, at a time.
CHUNK_SPANS = 128


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # a pattern that any text with a match contains, cheap to test
    score: float
    context: str


_LOCAL = "A-Za-z0-9._%+-"
KINDS = [
    Kind(
        "email",
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        r"mail|contact|correo|courriel",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", "", 0.8, r"card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.8, r"phone|call|tel|mobil"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "",
        0.9,
        r"iban|account|konto|cuenta|compte",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
        "",
        0.4,
        r"phone|call|tel|mobil|fax",
    ),
]
BASIC_KINDS = [kind.name for kind in KINDS[:4]]

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,found:string,score:double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _in_chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK_SPANS`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK_SPANS))
    return F.transform(starts, lambda start: F.slice(items, start, CHUNK_SPANS))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    """From the last digit on, every second one is doubled and counts by its digit sum."""
    digits = F.split(F.reverse(_digits(found)), "")
    terms = F.transform(digits, lambda d, i: F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int") + 1) * (i % 2) + d.cast("int") * (1 - i % 2))
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(found: Column) -> Column:
    """Country and check digits move to the end, letters count as 10 to 35; the number is 1 modulo 97."""
    packed = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(packed, F.lit(5)), F.substring(packed, 1, 4)), "")
    code = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(moved, F.lit(0), lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + code(c)) % 97) == 1


def _confirmed(kind: str, found: Column) -> Column:
    size = F.length(_digits(found))
    if kind == "ip":
        # A part may have leading zeros; its value counts.
        part_ok = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
        return F.forall(F.split(found, r"\."), lambda part: part_ok(part) & (F.substring(F.regexp_replace(part, "^0+(?=.)", ""), 1, 4).cast("int") <= 255))
    if kind == "card":
        return size.between(16, 19) & _passes_luhn(found)
    if kind == "phone":
        return size.between(8, 15)
    return _passes_mod_97(found) if kind == "iban" else F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order."""
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), hits.alias("hit"))
    none = F.array().cast(_SPANS)

    def step(done: Column, piece: Column) -> Column:
        gap, hit = piece["gap"], piece["hit"]
        begin = done["at"] + F.length(gap)
        end = begin + F.coalesce(F.length(hit), F.lit(0))
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), hit.alias("found"), F.least(score, F.lit(1.0)).alias("score"))
        keep = hit.isNotNull() & _confirmed(kind.name, hit)
        if kind.name not in BASIC_KINDS:
            keep &= score >= LEAST_SCORE
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def gather(done: Column, chunk: Column) -> Column:
        add = lambda own: F.struct(own["at"].alias("at"), F.array_append(done["spans"], own["spans"]).alias("spans"))
        return F.aggregate(chunk, F.struct(done["at"].alias("at"), none.alias("spans")), step, add)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
    located = F.flatten(F.aggregate(_let(pieces, _in_chunks), start, gather)["spans"])
    likely = F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)
    return F.when(likely & text.rlike(kind.pattern), located).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with an array of spans: ``kind, start, end, found, score``.

    ``start`` and ``end`` count code points; spans are ordered by kind, then
    start.  A null or empty text has none.  All columns and rows stay.
    """
    return docs.withColumn(spans_col, _all_spans(F.col(text_col)))


def _all_spans(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(text, kind) for kind in KINDS])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` finds replaced by its kind, as in ``<email>``.

    Spans may overlap; each stretch of overlapping spans gets the kind of its first.
    """
    text = F.col(text_col)
    part = lambda own, start, end: F.substr(own, (start + 1).cast("int"), (end - start).cast("int"))

    def mask_chunk(done: Column, chunk: Column) -> Column:
        """Masks the text from where the last chunk ended up to this chunk's last span."""
        base = done["at"]

        def masked(own: Column) -> Column:
            """The state after this chunk, whose stretch of text is ``own``."""

            def step(now: Column, span: Column) -> Column:
                out = F.concat(now["out"], part(own, now["at"] - base, span["start"] - base), F.lit("<"), span["kind"], F.lit(">"))
                out = F.when(span["start"] >= now["at"], out).otherwise(now["out"])
                return F.struct(F.greatest(now["at"], span["end"]).alias("at"), out.alias("out"))

            add = lambda now: F.struct(now["at"].alias("at"), F.array_append(done["out"], now["out"]).alias("out"))
            return F.aggregate(chunk, F.struct(base.alias("at"), F.lit("").alias("out")), step, add)

        reached = part(text, base, F.greatest(F.element_at(chunk, -1)["start"], base))
        return _let(reached, masked)

    def mask(spans: Column) -> Column:
        ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
        whole = lambda done: F.concat(F.array_join(done["out"], ""), F.substr(text, (done["at"] + 1).cast("int")))
        return F.when(F.size(spans) > 0, F.aggregate(_let(ordered, _in_chunks), begin, mask_chunk, whole)).otherwise(text)

    return docs.withColumn(text_col, _let(_all_spans(text), mask))
