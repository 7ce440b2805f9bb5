"""String helpers for matching manually entered names and building keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Trim and upper-case a name, preserving accents."""
    return F.upper(F.trim(name))


def normalize_unaccented_name(name: Column) -> Column:
    """Normalize a name and strip Spanish accents."""
    return F.translate(normalize_name(name), "ÁÉÍÓÚÜÑ", "AEIOUUN")


def matches_pattern(text: Column, pattern: Column | str) -> Column:
    """Match a LIKE pattern with no escape character: only ``%`` and ``_`` are special."""
    return F.like(text, F.replace(F.lit(pattern), F.lit("\\"), F.lit("\\\\")))


def length_prefixed_concat(*values: Column) -> Column:
    """Build a collision-free composite key by prefixing each value with its length (-1 for null)."""
    texts = [value.cast("string") for value in values]
    return F.concat_ws(
        ":",
        *(
            part
            for text in texts
            for part in (F.coalesce(F.length(text), F.lit(-1)), text)
        )
    )


def deletion_variants(text: Column, max_edits: int) -> Column:
    """Return all strings obtained by deleting up to ``max_edits`` characters.

    Two strings within that edit distance always share a variant, so an edit-distance search can
    run as an equi-join.
    """

    def generate_deletions(word: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(word) + 1)
        return F.transform(
            positions, lambda position: F.overlay(word, F.lit(""), position, 1)
        )

    variants = F.array(text)
    for _ in range(max_edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return variants
