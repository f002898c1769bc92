"""Document fingerprints: every word shingle's hash below a fixed fraction.

A fingerprint keeps the hashes that fall into the lowest ``FRACTION`` of all
64-bit numbers, so its size grows with the text and two fingerprints can be
compared, or merged, however unequal their texts are.  Texts too short to
leave ``LEAST`` hashes there keep their ``LEAST`` smallest ones instead, which
covers the shortest texts whole.  All of it is built from Spark's own
expressions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words per shingle, share of all hash values that is kept, and hashes a fingerprint keeps in any case.
SHINGLE_WORDS, FRACTION, LEAST = 5, 1 / 8, 16

# Largest hash value that every fingerprint keeps; hashes are signed.
CEILING = int(2**64 * FRACTION) - 2**63 - 1

ANY_HASH = 2**63 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, also where ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def _smallest(hashes: Column) -> Column:
    """The hashes that a fingerprint keeps, ascending."""

    def chosen(low: Column) -> Column:
        return F.when(F.size(low) >= LEAST, low).otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST))

    return _let(F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h <= CEILING))), chosen)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an ascending ``array<long>``.

    Words lie between white space, and upper case counts as lower case.  A text
    with fewer words than a shingle has one shingle; a text without words,
    or a null text, has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))

    nothing = F.array().cast("array<bigint>")
    return _let(words, lambda own: F.when(F.size(own) == 0, nothing).otherwise(_let(hashes(own), _smallest)))


def merge(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together, from their fingerprints alone."""
    return _let(F.array_union(a, b), _smallest)


def _reach(own: Column) -> Column:
    """Up to this value, a fingerprint holds all hashes of its text."""
    return F.when(F.size(own) < LEAST, ANY_HASH).otherwise(F.greatest(F.lit(CEILING), F.element_at(own, -1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; 0 where nothing can be compared."""

    def share(reach: Column) -> Column:
        own = F.size(F.filter(a, lambda h: h <= reach))
        both = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= reach))
        return F.when(own > 0, both / own).otherwise(0.0)

    return _let(F.least(_reach(a), _reach(b)), share)


def likeness(a: Column, b: Column) -> Column:
    """The larger of both containments, so a text and a much longer one that holds it score 1.

    Equal fingerprints, empty ones included, score 1.
    """
    return F.when(a == b, 1.0).otherwise(F.greatest(containment(a, b), containment(b, a)))


def as_text(own: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(own, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
