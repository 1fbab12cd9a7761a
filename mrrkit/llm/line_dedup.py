"""Lines that occur again, word for word or with one character changed, are removed after their first place.

The join is by segments. With one edit at most, one half of a line is shared as it is, and so is one half of the
other half: three quarters in all. A line is therefore listed once for each quarter that may hold the edit, under its
length and a hash of the three others, and lines look for their like under their own length and, cut as a line one
character shorter would be, under that length. Only lines that meet there are compared, by an edit distance that Spark
works out in a band as wide as the threshold. Lines meet only with three quarters in common, so even a phrase that
begins a million lines brings few of them together.

Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.shared import checkpointed, free_name, stored

EDITS = 1
QUARTERS = 4
#: Bits of the map that says which keys may be shared: 16 MB, however many keys there are.
MAP_BITS = 1 << 27
#: Shorter lines go only if they occur again word for word: with one character changed they often say something else.
SHORTEST = 40


def is_blank(text: str) -> Column:
    """Whether a text has nothing but white space."""
    return ~F.col(text).rlike(r"(?U)\S")


def _without(line: Column, length: Column, quarter: int, longer: int) -> Column:
    """A hash of ``length`` and of what a line shares with one of that length but for an edit in ``quarter``.

    ``longer`` is how many characters the line has more than that, all of them in the quarter.
    """
    begin, end = F.floor(length * quarter / QUARTERS), F.floor(length * (quarter + 1) / QUARTERS)
    return F.xxhash64(length, F.lit(quarter), F.substring(line, F.lit(1), begin.cast("int")),
                      F.substring(line, (end + longer + 1).cast("int"), F.length(line)))


def _keys(line: Column) -> Column:
    """Where a line is listed and where it looks for its like."""
    length = F.length(line)
    return F.explode(F.array(*[_without(line, length - longer, quarter, longer) for longer in range(EDITS + 1)
                               for quarter in range(QUARTERS)]))


def _maybe_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key may be in ``keys``: all that are, and few others while keys are few beside the map's bits.

    The map has one row for every 32,768 bits, so it is small enough to broadcast at any size of the input.
    """
    bit = F.pmod("key", F.lit(MAP_BITS))
    bits = (keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "bits"))


def similar_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, place) of each distinct line that is one edit away from a line with an earlier ``place``.

    ``lines`` (line_id, line, place) may hold a line any number of times; its least place counts. ``line_id`` is a
    64-bit hash of the line.
    """
    listed = lines.select("line_id", _keys(F.col("line")).alias("key"))
    shared = checkpointed(listed.groupBy("key").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"))
                          .where("a < b").select("key"))
    met = (_maybe_in(lines.select("*", _keys(F.col("line")).alias("key")), shared)
           .groupBy("key", "line_id", "line").agg(F.min("place").alias("place")))
    met = checkpointed(met)
    earlier = met.select("key", F.col("line").alias("other"), F.col("place").alias("first"))
    near = F.levenshtein("line", "other", EDITS)
    return (met.join(earlier, "key").where((F.col("first") < F.col("place")) & (near >= 0) & (near <= EDITS))
            .select("line_id", "line").distinct())


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and n_lines and n_removed.

    Of equal lines the first stays, by doc_id and then by place in the text; a line that is one edit away from an
    earlier one goes as well if it has ``SHORTEST`` characters. All other lines stay, blank ones always. Rows with the
    same doc_id and text count as one document and stay equal. Null texts stay null and have no lines; a row without doc_id comes first. Other columns
    are handed through; where one is called n_lines or n_removed, the new one has an underscore after its name.
    """
    # The documents' columns travel in one struct, so that their names can't meet those used here.
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), "doc_id", "text",
                            F.xxhash64("doc_id", "text").alias("_row"))
    parts = F.split("text", "\n", -1)
    lines = (rows.select("_row", "doc_id", F.posexplode(parts).alias("at", "line")).where(~is_blank("line"))
             .select(F.xxhash64("line").alias("line_id"), "line", F.struct("doc_id", "_row", "at").alias("place")))
    places = stored(lines.select("line_id", F.crc32(F.col("line").cast("binary")).alias("check"), "place"), "lines")

    equal = ["line_id", "check"]
    repeated = (places.groupBy(*equal).agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .where("first < last").select(*equal, "first"))
    similar = (similar_lines(lines.where(F.length("line") >= SHORTEST))
               .select("line_id", F.crc32(F.col("line").cast("binary")).alias("check"), F.lit(True).alias("similar")))
    marks = checkpointed(repeated.join(similar, equal, "full"))
    removed = (places.join(marks, equal).where("similar or place <> first")
               .groupBy(F.col("place._row").alias("_row")).agg(F.collect_set("place.at").alias("_removed")))
    removed = checkpointed(removed)

    joined = rows.join(removed, "_row", "left")
    gone = F.coalesce(F.size("_removed"), F.lit(0))
    # Places are told apart by hash, and the text is split once, so that a long text takes time in proportion to its lines.
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_removed")
    rest = F.transform(F.array(parts), lambda split: F.array_join(F.transform(left, lambda at: F.get(split, at)), "\n"))
    text = F.when(gone == 0, F.col("text")).otherwise(F.get(rest, F.lit(0)))
    return joined.select(*[text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns],
                         F.coalesce(F.size(parts), F.lit(0)).cast("long").alias(free_name("n_lines", documents)),
                         gone.cast("long").alias(free_name("n_removed", documents)))
