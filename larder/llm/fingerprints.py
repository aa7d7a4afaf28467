"""Merkle fingerprints of documents.

The tree has a digest per paragraph (line), a digest per section (a run of
paragraphs) built from theirs, and a root built from the sections. Equal
roots mean equal texts. Where roots differ, differing sections and then
differing paragraphs locate the edit. Below each paragraph lie the hashes of
its short pieces, which tell how much text two differing paragraphs share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 8
#: A piece ends at a mark or a rare letter, so where it is cut depends on its own
#: letters and not on what stands before it; without any, after 64 characters.
PIECE = r"[^.!?,;vk7]{1,64}[.!?,;vk7]*|[.!?,;vk7]+"


def _bind(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def merkle_tree(text: Column, section: int = SECTION_PARAGRAPHS) -> Column:
    """The tree of one text: ``root``, ``sections``, ``paragraphs`` and ``pieces``.

    NULL counts as the empty text, which has one empty paragraph. Section
    ``i`` covers the paragraphs from ``i * section`` on. The root is built
    from whole digests; the branches keep the first 16 and 8 digits of theirs.
    ``pieces`` holds an array of 32-bit hashes for each paragraph.
    """

    def sections_of(leaves: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(leaves), F.lit(section))
        return F.transform(firsts, lambda first: F.md5(F.array_join(F.slice(leaves, first, section), "")))

    def tree(lines: Column) -> Column:
        leaves = F.transform(lines, lambda line: F.md5(line))
        digests = _bind(leaves, lambda own: F.struct(own.alias("leaves"), sections_of(own).alias("branches")))
        return _bind(
            digests,
            lambda d: F.struct(
                F.sha2(F.array_join(d["branches"], ""), 256).alias("root"),
                F.transform(d["branches"], lambda x: F.substring(x, 1, 16)).alias("sections"),
                F.transform(d["leaves"], lambda x: F.substring(x, 1, 8)).alias("paragraphs"),
                F.transform(lines, lambda line: F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda x: F.hash(x))).alias("pieces"),
            ),
        )

    return _bind(F.split(F.coalesce(text, F.lit("")), "\n"), tree)


def likeness(tree: Column, other: Column) -> Column:
    """Share of text that two trees have in common, from 0 to 1; 1 for equal roots.

    Paragraphs with equal digests at the same place are shared as they are.
    Only the differing ones are opened, and their distinct pieces compared,
    wherever these stand.
    """

    def compared(at: Column) -> Column:
        def opened(t: Column) -> Column:
            return F.array_distinct(F.flatten(F.transform(at, lambda i: F.coalesce(F.get(t["pieces"], i), F.array().cast("array<int>")))))

        def count(t: Column, places: Column | None = None) -> Column:
            found = t["pieces"] if places is None else F.transform(places, lambda i: F.get(t["pieces"], i))
            return F.aggregate(found, F.lit(0), lambda total, x: total + F.coalesce(F.size(x), F.lit(0)))

        same = count(tree) - count(tree, at)
        sets = F.struct(same.alias("same"), opened(tree).alias("a"), opened(other).alias("b"))
        return _bind(
            sets,
            lambda x: F.try_divide(
                2.0 * (x["same"] + F.size(F.array_intersect(x["a"], x["b"]))), (2 * x["same"] + F.size(x["a"]) + F.size(x["b"])).cast("double")
            ),
        )

    return F.when(tree["root"] == other["root"], 1.0).otherwise(F.coalesce(_bind(edited_paragraphs(tree, other), compared), F.lit(0.0)))


def edited_paragraphs(tree: Column, other: Column, section: int = SECTION_PARAGRAPHS) -> Column:
    """Positions of paragraphs of ``tree`` that differ from those at the same place in ``other``.

    Only sections with differing digests are opened. Paragraphs that only
    ``other`` has follow as positions past the end of ``tree``.
    """

    def differs(level: str, i: Column) -> Column:
        return ~F.get(tree[level], i).eqNullSafe(F.get(other[level], i))

    def last(level: str) -> Column:
        return F.greatest(F.size(tree[level]), F.size(other[level])) - 1

    branches = F.filter(F.sequence(F.lit(0), last("sections")), lambda i: differs("sections", i))
    leaves = F.flatten(F.transform(branches, lambda i: F.sequence(i * section, F.least(i * section + section - 1, last("paragraphs")))))
    return F.filter(leaves, lambda i: differs("paragraphs", i))


def rendered(tree: Column) -> Column:
    """A tree as text: root, sections, paragraphs and pieces, parted by colons.

    Digests are joined by dots. Pieces are eight hexadecimal digits each, with
    a comma between paragraphs.
    """
    low = F.lit(0xFFFFFFFF).cast("long")
    digits = F.transform(tree["pieces"], lambda own: F.array_join(F.transform(own, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(low)), 8, "0")), ""))
    return F.concat_ws(":", tree["root"], F.array_join(tree["sections"], "."), F.array_join(tree["paragraphs"], "."), F.array_join(digits, ","))


def parsed(fingerprint: Column) -> Column:
    """The tree that ``rendered`` wrote, to compare stored fingerprints and locate edits."""

    def number(digits: Column) -> Column:
        value = F.conv(digits, 16, 10).cast("long")
        return F.when(value >= 1 << 31, value - (1 << 32)).otherwise(value).cast("int")

    return _bind(
        F.split(fingerprint, ":"),
        lambda part: F.struct(
            part[0].alias("root"),
            F.split(part[1], "[.]").alias("sections"),
            F.split(part[2], "[.]").alias("paragraphs"),
            F.transform(F.split(part[3], ","), lambda own: F.transform(F.regexp_extract_all(own, F.lit(".{8}"), F.lit(0)), number)).alias("pieces"),
        ),
    )
