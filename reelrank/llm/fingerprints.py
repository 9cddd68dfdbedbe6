"""Document fingerprints that keep a fixed fraction of all shingle hashes (FracMinHash).

A hash is kept or not whatever text it is in. So a sketch grows with its text, the sketch of a union
is the union of the sketches, and a paragraph can be compared with a book. Everything here is a
built-in expression. Only sketches made with the same parameters can be compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import unique_column_name
from reelrank.llm.words import words
from reelrank.operators.skew import salted_join

SHINGLE_WORDS = 5
SCALE = 8


def shingle_hashes(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A 63-bit hash of every run of lower-cased words. A shorter text is one run; null has none."""

    def hashed(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(own) - shingle_words, F.lit(0)))

        def shingle(start: Column) -> Column:
            run = (F.get(own, start + shift) for shift in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*run), 1)

        return F.when(F.size(own) > 0, F.transform(starts, shingle)).otherwise(
            F.array()
        )

    # Passing the words through a lambda has them found once per text, not once per shingle.
    return F.transform(F.array(words(F.lower(text))), hashed)[0]


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The distinct shingle hashes in the lowest ``1 / scale`` of their range, in rising order.

    Null and blank texts have an empty sketch, and texts of a few words often do.
    """
    kept = F.filter(
        shingle_hashes(text, shingle_words), lambda h: h <= (2**63 - 1) // scale
    )
    return F.sort_array(F.array_distinct(kept))


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """The sketch of two texts' shingles together."""
    return F.sort_array(F.array_union(left, right))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """The estimated Jaccard similarity of two sketched texts. Two empty sketches are equal: 1."""
    shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(shared, F.size(left) + F.size(right) - shared), F.lit(1.0)
    )


def estimate_containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; null if it is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """The inverse of :func:`to_text`."""
    digits = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(digits, lambda own: F.conv(own, 16, 10).cast("bigint"))


def compare_versions(rows: DataFrame, *versions: str, scale: int = SCALE) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with each column ``<version>_text``.

    A version adds ``<version>_fingerprint``, the resemblance ``near_<version>``, and the
    containment of the text in it, ``within_<version>``. Rows are independent of each other.
    """
    own = unique_column_name(rows, "sketch")
    rows = rows.withColumn(own, sketch("text", scale)).withColumn(
        "fingerprint", sketch_to_hex(own)
    )
    other = unique_column_name(rows, "other")
    for version in versions:
        results = {
            f"{version}_fingerprint": sketch_to_hex(other),
            f"near_{version}": estimate_jaccard(own, other),
            f"within_{version}": estimate_containment(own, other),
        }
        rows = rows.withColumn(other, sketch(f"{version}_text", scale)).withColumns(
            results
        )
    return rows.drop(own, other)


def build_corpus_sketch(docs: DataFrame, scale: int = SCALE) -> DataFrame:
    """The merged sketch of all texts, as one row per ``hash``, since it grows with them."""
    return docs.select(F.explode(sketch("text", scale)).alias("hash")).distinct()


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """``doc_id, containment``: how much of each document a stored :func:`corpus_sketch` holds.

    It is null for an empty sketch. Rows that share an id, or lack one, are measured together.
    """
    hashes = docs.select("doc_id", F.explode_outer(sketch("text", scale)).alias("hash"))
    marked = salted_join(
        hashes, corpus.select("hash", F.lit(True).alias("held")), "hash", "left"
    )
    share = F.try_divide(F.count("held"), F.count("hash"))
    return marked.groupBy("doc_id").agg(share.alias("containment"))
