"""Document fingerprints that follow edit distance: order MinHash.

A text is a sequence of word pairs, each numbered by how often it has occurred
before. Their hashes lie on a circle. Every signature starts at its own point
of the circle, takes the first two pairs it meets, puts them back into text
order and hashes them. Two texts get the same signature only if they share
those pairs and keep their order, so moved passages lower the likeness, which
plain MinHash would not notice.

Some texts have no blanks between words, such as Chinese ones, or consist of
one long token. There every character starts a word of four characters.

Everything is a column expression. A pair is one 64-bit number, its hash in
the upper half and its position in the lower, so one sort of numbers serves
all signatures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
# Scripts written without blanks, and runs too long for a word.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
            r"|[^\x20\x09-\x0D]{41}")
WINDOW = 4
SIGNATURES = 32
TUPLE = 2
HIGH = -(1 << 32)
LOW = (1 << 32) - 1
DIGITS = 8
# Where on the circle of hashes each signature starts, in ascending order.
STARTS = [(k * (2**32 // SIGNATURES) - 2**31) << 32 for k in range(SIGNATURES)]


def _words(text: Column) -> Column:
    """Words between blanks; those without a clear end are cut into overlapping windows."""
    def windows(word: Column) -> Column:
        # The inner array is bound to a variable, so the word is split only once.
        return F.flatten(F.transform(F.array(F.split(word, "")), lambda chars: F.transform(
            chars, lambda _, i: F.concat_ws("", F.slice(chars, i + 1, F.lit(WINDOW))))))

    words = F.split(F.trim(F.regexp_replace(text, BLANKS, " ")), " ")
    return F.when(text.rlike(UNSPACED), F.flatten(F.transform(
        words, lambda w: F.when(w.rlike(UNSPACED), windows(w)).otherwise(F.array(w))))).otherwise(words)


def _numbered_pairs(pairs: Column) -> Column:
    """Pairs hashed with their occurrence number, from the sorted packed pairs.

    Equal pairs stand together after sorting; the distance from the start of
    such a run is the occurrence number.
    """
    size = F.size(pairs)
    places = F.sequence(F.lit(0), size - 1)
    starts = F.filter(places, lambda i: (i == 0) | (
        F.shiftright(pairs[i], 32) != F.shiftright(pairs[F.greatest(i - 1, F.lit(0))], 32)))
    return F.when(size > 0, starts)


def add_fingerprint(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """``df`` with the fingerprint of a text column, a string of hex digits.

    Equal texts have equal fingerprints. Null and empty texts share one, as
    do all texts of blanks. A text of one word has that word as its only
    pair. A column named ``into`` in the input is replaced.
    """
    words, pairs, starts, marks = (f"{into}__{k}" for k in ("words", "pairs", "starts", "marks"))
    df = df.withColumn(words, _words(F.coalesce(text_col, F.lit(""))))
    hashed = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn(pairs, F.sort_array(F.transform(
        hashed, lambda h, i: h.bitwiseAND(F.lit(HIGH)).bitwiseOR(i.cast("long"))))).drop(words)
    df = df.withColumn(starts, _numbered_pairs(F.col(pairs)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(pairs)))
    df = df.withColumn(marks, F.flatten(F.zip_with(starts, ends, lambda a, b: F.transform(
        F.sequence(a, b - 1), lambda i: F.xxhash64(F.shiftright(F.col(pairs)[i], 32), i - a).bitwiseAND(F.lit(HIGH))
        .bitwiseOR(F.col(pairs)[i].bitwiseAND(F.lit(LOW))))))).drop(pairs, starts)
    # The starts are sorted in with the pairs: their places tell how many pairs come before.
    circle = f"{into}__circle"
    df = df.withColumns({circle: F.sort_array(F.concat(F.col(marks), F.array(*[F.lit(x) for x in STARTS]))),
                         marks: F.sort_array(marks)})
    signatures = [_signature(F.col(marks), F.array_position(circle, F.lit(x)) - k - 1) for k, x in enumerate(STARTS)]
    return df.withColumn(into, F.concat(*signatures)).drop(marks, circle)


def _signature(marks: Column, before: Column) -> Column:
    """Hash of the two pairs that follow the first ``before`` ones on the circle, in text order."""
    size = F.size(marks)
    a, b = (marks[F.pmod(before + k, size).cast("int")] for k in range(TUPLE))
    forward = a.bitwiseAND(F.lit(LOW)) <= b.bitwiseAND(F.lit(LOW))
    first, second = F.shiftright(a, 32), F.shiftright(b, 32)
    value = F.when(forward, F.xxhash64(first, second)).otherwise(F.xxhash64(second, first))
    return F.right(F.lpad(F.lower(F.hex(value)), 16, "0"), F.lit(DIGITS))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of pairs that two fingerprinted texts have in common and in order.

    A signature agrees only if all its pairs do, hence the root.
    """
    def agrees(k: Column) -> Column:
        at = k * DIGITS + 1
        return F.substring(a, at, F.lit(DIGITS)) == F.substring(b, at, F.lit(DIGITS))

    agreeing = F.size(F.filter(F.sequence(F.lit(0), F.lit(SIGNATURES - 1)), agrees))
    return F.when(a.isNotNull() & b.isNotNull(), F.pow(agreeing / SIGNATURES, F.lit(1 / TUPLE)))
