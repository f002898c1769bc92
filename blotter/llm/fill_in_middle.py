"""Fill-in-the-middle training texts: documents cut in three and laid out anew.

Cuts are drawn in code points from a hash of the document's id, so a lost task
makes the same texts again.  A boundary set turns them into byte offsets;
only the texts go to Python and only the offsets come back.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.boundaries import character_boundaries

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _cut_offsets(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Code points of each text, both cuts in code points, and in bytes."""
    offsets = np.frombuffer(text.buffers()[1], np.int64 if pa.types.is_large_string(text.type) else np.int32)
    offsets = offsets[text.offset : text.offset + len(text) + 1].tolist()
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    found = np.zeros((5, len(text)), np.int64)
    for i, (h1, h2) in enumerate(zip(first.to_pylist(), second.to_pylist())):
        units = character_boundaries(data[offsets[i] : offsets[i + 1]])
        n = len(units) - 1
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        found[:, i] = n, a, b, units.select(a), units.select(b)
    return pa.StructArray.from_arrays([pa.array(row) for row in found], ["n", "a", "b", "a_byte", "b_byte"])


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from a hash of the seed and the id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    cut_percent: int = 90,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, where ``output`` is the text itself.  Texts that are
    empty or null, or hold one of the markers, stay plain, so ``restore`` always
    finds the text again.  Rows with equal ids are cut by equal draws.
    """
    h1, h2, h3, h4 = _draws(id_col, seed)
    cut = F.arrow_udf(_cut_offsets, "n long, a long, b long, a_byte long, b_byte long")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | (h3 % 100 >= cut_percent), "plain")
    form = form.when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = (
        docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
        .withColumn("form", form)
        .withColumn("cut", cut("text", h1, h2))
    )

    def piece(start: Column, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    a, b, end = F.col("cut.a_byte"), F.col("cut.b_byte"), F.octet_length("text")
    prefix, middle, suffix = piece(F.lit(0), a), piece(a, b), piece(b, end)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    is_cut = F.col("form") != "plain"
    return cuts.select(
        F.col(id_col).alias("doc_id"),
        F.col("cut.n").alias("n"),
        "form",
        F.when(is_cut, F.col("cut.a")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.b") - F.col("cut.a")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    pieces = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    in_order = lambda own: F.when(form == "psm", F.concat(own[1], own[3], own[2])).otherwise(F.concat(own[2], own[3], own[1]))
    return F.when(form == "plain", output).otherwise(F.transform(F.array(pieces), in_order)[0])
