"""Document fingerprints: Merkle trees over passages, paragraphs and sections, in Spark expressions.

Leaves are passages of a few words that end at punctuation at the latest. A paragraph is a line and
has a digest of its text; a section is a run of paragraphs that ends where a paragraph's digest says
so, which keeps sections aligned when paragraphs are added or removed; the root is a digest of the
section digests. A fingerprint writes the tree as text::

    root/section:paragraph.leaf.leaf:paragraph.leaf/section:paragraph.leaf

Equal roots mean equal texts. Otherwise the branches that differ lead to the edited paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to five words with what follows them, as far as the next punctuation.
PASSAGE = r"(?:[^\s.,;:!?]+\s?){1,5}[\s.,;:!?]*|[\s.,;:!?]+"

# A section ends after a paragraph whose digest is below this: one paragraph in four.
SECTION_ENDS = "4"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; a null text counts as empty."""

    def leaf(passage: Column) -> Column:
        return F.hex(F.xxhash64(passage).bitwiseAND(F.lit(0xFFFFFF)))

    def paragraph(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(PASSAGE), F.lit(0)), leaf)
        return bind(F.substring(F.md5(line), 1, 16), lambda digest: F.concat(
            digest, F.lit("."), F.array_join(leaves, "."),
            F.when(digest < SECTION_ENDS, "/").otherwise(":"),
        ))

    def section(paragraphs: Column) -> Column:
        return F.concat(F.substring(F.md5(paragraphs), 1, 16), F.lit(":"), paragraphs)

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    sections = F.transform(F.split(F.array_join(F.transform(lines, paragraph), ""), "/"), section)
    return bind(sections, lambda tree: F.concat(
        F.md5(F.array_join(F.transform(tree, lambda s: F.substring(s, 1, 16)), "")), F.lit("/"),
        F.array_join(tree, "/"),
    ))


def root(print_: Column) -> Column:
    return F.substring(print_, 1, 32)


def likeness(a: Column, b: Column) -> Column:
    """1 for equal texts; otherwise the share of distinct tree nodes that two fingerprints have in
    common, from 0 (nothing) to just under 1."""

    def nodes(p: Column) -> Column:
        return F.array_distinct(F.split(F.substring(p, F.lit(34), F.length(p)), "[/:.]+"))

    def share(both: Column) -> Column:
        sizes = F.greatest(F.size(both["a"]), F.size(both["b"]))
        return F.size(F.array_intersect(both["a"], both["b"])) / (sizes + F.lit(1e-9))

    return F.when(root(a) == root(b), F.lit(1.0)).otherwise(
        bind(F.struct(nodes(a).alias("a"), nodes(b).alias("b")), share)
    )


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Digests of paragraphs of ``after`` that ``before`` lacks, in order.

    Only sections whose digests differ are opened.
    """

    def sections(p: Column) -> Column:
        return F.slice(F.split(p, "/"), 2, 2_000_000_000)

    def paragraphs(changed: Column) -> Column:
        return F.regexp_extract_all(F.array_join(changed, "/"), F.lit(r":([0-9a-f]{16})\."), F.lit(1))

    old, new = sections(before), sections(after)
    return F.array_except(paragraphs(F.array_except(new, old)), paragraphs(F.array_except(old, new)))
