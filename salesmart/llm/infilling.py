"""Turns documents into fill-in-the-middle examples, and such examples back into documents.

A text is cut at two units drawn from its id, and its middle moves to the end, so that a model learns
to write what fits between a beginning and an ending. Units are single code points or whatever a
pattern finds, such as words, so that no word is torn apart.

The place of a cut is found in a skip list over the units: every node of an express lane knows how many
units and how many code points it spans, so a search passes whole stretches of text and still ends
exactly at the unit it looks for.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import map_texts, read_documents

# Marks before the beginning, the ending and the middle. None may start with the end of another.
MARKS = ("<P>", "<S>", "<M>")

# Percent of documents that are rearranged, and percent of those that start with the ending.
REARRANGED_PERCENT = 90
ENDING_FIRST_PERCENT = 20

# Nodes of a lane under one node of the lane above.
LANE_STEP = 16

# Per lane, from the fastest down: how many units and how many code points each node spans.
Lanes = list[tuple[list[int], list[int]]]


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit; a unit lasts until the next match of the pattern begins."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = {0, *(m.start() for m in unit.finditer(text))} - {len(text)}
    return np.diff(np.array(sorted(starts), np.int64), append=len(text))


def express_lanes(widths: np.ndarray) -> Lanes:
    """A skip list over units of the given widths."""
    units, points = np.ones(len(widths), np.int64), widths
    lanes = [(units, points)]
    while len(units) > LANE_STEP:
        heads = np.arange(0, len(units), LANE_STEP)
        units, points = np.add.reduceat(units, heads), np.add.reduceat(points, heads)
        lanes.append((units, points))
    return lanes[::-1]


def code_points_before(lanes: Lanes, rank: int) -> int:
    """Code points of the first ``rank`` units, found by going down the lanes."""
    node = passed = points = 0
    for units, widths in lanes:
        node *= LANE_STEP
        while node < len(units) and passed + units[node] <= rank:
            passed += int(units[node])
            points += int(widths[node])
            node += 1
    return points


def rearrange(
    key: str, text: str, unit: re.Pattern | None, marks: tuple[str, str, str]
) -> tuple[int, str, int | None, int | None, str]:
    """Code points, form, code points of beginning and middle, and the rearranged text."""
    digest = sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in marks) or chosen % 100 >= REARRANGED_PERCENT:
        return len(text), "plain", None, None, text
    widths = unit_widths(text, unit)
    lanes = express_lanes(widths)
    ranks = sorted(h % (len(widths) + 1) for h in (first, second))
    start, end = (code_points_before(lanes, r) for r in ranks)
    before, after, middle = marks
    parts = before + text[:start], after + text[end:]
    form = "spm" if order % 100 < ENDING_FIRST_PERCENT else "psm"
    ordered = parts[::-1] if form == "spm" else parts
    return len(text), form, start, end - start, "".join([*ordered, middle, text[start:end]])


def infill_documents(
    docs: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    seed: int = 1,
    unit: str | None = None,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """``keep`` columns with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text``.

    ``form`` is ``psm`` (beginning, ending, middle), ``spm`` (ending, beginning, middle) or ``plain``
    for texts left as they are: a tenth of all, empty ones and those that contain a mark. Lengths are
    in code points and null for plain texts. Cuts depend on ``seed`` and ``doc_id`` only, so reruns
    and repeated rows agree; rows with a null id are cut as if it were empty. ``unit`` is a regular
    expression at whose matches a text may be cut; without it, every code point may. Null texts count
    as empty, and an empty table gives an empty result.
    """

    def make() -> Callable[[list[tuple]], list[tuple]]:
        pattern = re.compile(unit) if unit else None
        return lambda rows: [rearrange(f"{seed}:{i or ''}", t or "", pattern, marks) for i, t in rows]

    added = "n bigint, form string, prefix_chars bigint, middle_chars bigint, text string"
    return map_texts(docs, added, make, keep, also="doc_id")


def restored_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The document that a rearranged text was made from."""
    before, after, middle = marks

    def part(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(text, start, -1), end, 1)

    ending = F.when(form == "spm", part(after, before)).otherwise(part(after, middle))
    beginning = F.when(form == "spm", part(before, middle)).otherwise(part(before, after))
    moved = F.concat(beginning, F.substring_index(text, middle, -1), ending)
    return F.when(form == "plain", text).otherwise(moved)


def document_infilling(spark: SparkSession, location: str) -> DataFrame:
    """Forms, cuts and digests of all documents as fill-in-the-middle examples, and of their way back."""
    examples = infill_documents(read_documents(spark, location))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
