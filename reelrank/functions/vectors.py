"""Factor vector validation, scoring, and the ``index|value`` text format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.text import is_full_match

# The default vector dimension.
VECTOR_DIM = 20

# Scores equal to this many decimal places are tied. Ties are broken by ascending id.
SCORE_DECIMALS = 6

# One token of the text format, such as "3|-1.5e-05".
TEXT_TOKEN_PATTERN = r"[0-9]+\|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above all numbers), null for null."""
    return (number > float("-inf")) & (number < float("inf"))


def is_valid_vector(vector: Column, width: int = VECTOR_DIM) -> Column:
    """Check whether a vector consists of exactly ``width`` finite numbers. Never returns null."""
    return F.coalesce(
        (F.size(vector) == width) & F.forall(vector, is_finite), F.lit(False)
    )


def dot(left: str, right: str, width: int = VECTOR_DIM) -> Column:
    """Compute the double-precision dot product of two named vector columns; null if either is null.

    The sum is unrolled because ``aggregate`` does not support code generation.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(width))
    )


def norm(vector: str, width: int = VECTOR_DIM) -> Column:
    """Compute the L2 norm. Apply it before a join so that it is evaluated once per vector."""
    return F.sqrt(dot(vector, vector, width))


def cosine(dot_product: Column, left_norm: Column, right_norm: Column) -> Column:
    """Compute cosine similarity from a dot product and both norms; 0 if either vector is zero."""
    norm_product = left_norm * right_norm
    return F.when(norm_product == 0, 0.0).otherwise(dot_product / norm_product)


def format_vector_text(vector: Column) -> Column:
    """Format a vector as ``0|v0 1|v1 ...``, with enough precision for a lossless round trip."""
    tokens = F.transform(
        vector,
        lambda value, index: F.concat_ws(
            "|", index.cast("string"), value.cast("string")
        ),
    )
    return F.array_join(tokens, " ")


def parse_vector_text(text: Column, width: int = VECTOR_DIM) -> Column:
    """Parse exactly ``width`` tokens into 32-bit floats in input order; null for malformed text.

    The indices are ignored. Values too large for 32 bits overflow to infinity.
    """
    is_well_formed = is_full_match(
        text, f"{TEXT_TOKEN_PATTERN}(?: {TEXT_TOKEN_PATTERN}){{{width - 1}}}"
    )
    values = F.transform(
        F.split(text, " "), lambda token: F.substring_index(token, "|", -1)
    )
    return F.when(is_well_formed, values.try_cast("array<float>"))
