"""Lines that many documents share, such as menus, notices and licences.

Lines are compared by a 128-bit hash of their normalised text. Which lines of a
text go depends on the text alone, so places are found once per distinct text
and joined back by the text's own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.staging import written

SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, min_chars: int) -> Column:
    """A hash per line, trimmed and with A-Z in lower case; null for lines shorter than ``min_chars``."""
    def key(line: Column) -> Column:
        plain = F.btrim(line, F.lit(SPACE))
        return F.when(F.char_length(plain) >= min_chars, F.md5(plain))

    return F.transform(_lines(F.translate(text, CAPITALS, CAPITALS.lower())), key)


def without_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, text_column: str = "text", into: str = "lines") -> DataFrame:
    """Drop every line that ``min_documents`` documents or more have.

    Lines are equal if they are so without the white space at their ends and
    with A-Z in lower case; a document counts once for each of its lines, and
    lines with fewer than ``min_chars`` characters stay. Adds the struct
    ``into`` (which replaces a column of that name): ``total`` lines, ``dropped``
    lines, and the ``kept`` text. Null and empty texts have one empty line. Each
    row is a document of its own, also where rows or ids repeat. A text of any
    length stays whole within one row. An empty table stays empty."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    counted = docs.select(F.explode(F.array_distinct(_keys(text, min_chars))).alias("key")).where("key is not null").groupBy("key").agg(F.count("*").alias("documents"))
    # Written, so that Spark knows its size and can split the places of a very common line over tasks.
    common = written(counted.where(F.col("documents") >= min_documents).select("key"), "common_lines")
    keyed = docs.select(F.md5(text).alias("text_key"), _keys(text, min_chars).alias("keys"))  # first, or each line would hash its whole text
    placed = keyed.select("text_key", F.posexplode("keys").alias("place", "key"))
    found = placed.join(common, "key").groupBy("text_key").agg(F.collect_set("place").alias("places"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.md5(text).alias("text_key")).join(found, "text_key", "left")

    lines, places = _lines(F.col("row")[text_column]), F.coalesce("places", F.array().cast("array<int>"))

    def rest(split: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), places)
        return F.array_join(F.transform(stay, lambda i: F.get(split, i)), "\n")

    # Through an array of one, or the text would be split again for each line.
    kept = F.when(F.size(places) == 0, F.coalesce(F.col("row")[text_column], F.lit(""))).otherwise(F.transform(F.array(lines), rest)[0])
    result = F.struct(F.size(lines).cast("long").alias("total"), F.size(places).cast("long").alias("dropped"), kept.alias("kept"))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != into], result.alias(into))
