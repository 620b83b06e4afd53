"""Document fingerprints that add up: a multiset hash over sentences.

Every sentence is hashed to a vector of 128 random zeros and ones, and a text's fingerprint is the sum
of its sentences' vectors, each lane modulo 2**16, with their number. So the order of sentences
doesn't matter, a sentence is put in or taken out by adding or subtracting its vector, and texts of
the same sentences have equal fingerprints. Two fingerprints also tell how much the texts share: the
less the lanes' sums differ, measured against chance, the more sentences are the same.

Four lanes lie in one long, so that one addition serves four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.ordering import with_row_number

WORDS = 32                       # longs of four lanes each
LANES = 4 * WORDS
ONES = 0x0001000100010001        # the lowest bit of every lane
TOPS = 0x8000800080008000 - (1 << 64)
SIGN = -(1 << 63)
#: Neighbouring ids are put in order in groups of so many bits.
BIN_BITS = 6


def fingerprint(text: Column) -> Column:
    """A text's lanes as an array of longs, the number of its sentences last.

    Sentences end at line ends, full stops and the like; white space around them is ignored. A text
    without sentences has zeros.
    """
    pieces = F.filter(F.transform(F.split(text, r"[\n.!?|]+"), lambda s: F.trim(s)),
                      lambda s: s != "")
    hashes = F.transform(pieces, lambda s: F.struct(F.xxhash64(s).alias("a"),
                                                    F.xxhash64(s, F.lit(1)).alias("b")))

    def add(lanes: Column, h: Column) -> Column:
        # Lanes add without a carry between them: the top bits are added apart, by exclusive or. The
        # sum starts from the lowest long, so that a carry into the sign doesn't overflow.
        return F.transform(lanes, lambda lane, i: (
            lane.bitwiseAND(F.lit(~TOPS)).bitwiseOR(F.lit(SIGN)) + F.call_function(
                "shiftright", F.when(i < 16, h["a"]).otherwise(h["b"]), i % 16).bitwiseAND(
                F.lit(ONES))).bitwiseXOR(lane.bitwiseAND(F.lit(TOPS)).bitwiseXOR(F.lit(SIGN))))

    zeros = F.array_repeat(F.lit(0).cast("long"), WORDS)
    return F.concat(F.aggregate(hashes, zeros, add), F.array(F.size(pieces).cast("long")))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from 0 to 1, by their fingerprints; 1 if those are equal.

    Each lane's sum is taken from its expected value, half the number of sentences. The products of
    two texts' lanes then estimate the sentences they share, with an error of about 0.09. Sums are only
    known modulo 2**16, but lie so near to the expected value that the nearest fitting one is right.
    """
    def excess(print_: Column, i: Column, lane: int) -> Column:
        value = F.shiftrightunsigned(F.get(print_, i), 16 * lane).bitwiseAND(F.lit(0xFFFF))
        twice = 2 * value - F.get(print_, F.lit(WORDS))
        return (F.pmod(twice + (1 << 16), F.lit(1 << 17)) - (1 << 16)).cast("double")

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(WORDS - 1)), F.lit(0.0), lambda s, i: s + sum(
            (excess(x, i, k) * excess(y, i, k) for k in range(1, 4)), excess(x, i, 0) * excess(y, i, 0)))

    shared = 2 * product(a, b) / F.nullif(product(a, a) + product(b, b), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(
        F.coalesce(F.least(F.greatest(shared, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)))


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(x))), "-")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``; after the last the first.

    Neighbouring ids share a bin, which bounds what is sorted together; only the first row of each
    bin is moved once more, to the bin before. Rows without id come last, and rows that share an id
    follow each other by their columns.
    """
    nowhere = F.lit(-(1 << 62))
    binned = docs.withColumn("bin", F.coalesce(F.shiftright("doc_id", BIN_BITS).cast("long"), nowhere))
    order = Window.partitionBy("bin").orderBy(F.desc_nulls_last("doc_id"), *columns)
    placed = binned.select("*", F.row_number().over(order).alias("place"), F.lead(F.struct(
        *columns)).over(order).alias("following"))
    bins = with_row_number(binned.select("bin").distinct(), F.desc("bin"), name="number")
    count = bins.count()
    after = bins.select(F.pmod(F.col("number") - 1, F.lit(max(count, 1))).alias("number"),
                        F.col("bin").alias("next_bin")).join(bins, "number")
    heads = (placed.where("place = 1").select(F.col("bin").alias("next_bin"),
                                              F.struct(*columns).alias("head"))
             .join(after, "next_bin").select("bin", "head"))
    found = F.coalesce("following", "head")
    return placed.join(heads, "bin").select(
        *docs.columns, *(found[c].alias(f"next_{c}") for c in columns))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare both and the next document.

    In the edited copy the last half of a text is replaced by as much of the next document's
    beginning. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty. A document that stands alone is its own next. Repeated rows each
    have a row; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    pairs = with_next(docs.select("doc_id", text.alias("text"), fingerprint(text).alias("print")),
                      ["text", "print"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    rows = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "print", "next_print",
                        edited.alias("edited"))
    # An exploded value is computed once, while a plain column may be written out wherever it's used.
    rows = rows.select("*", F.explode(F.array(fingerprint(F.col("edited")))).alias("edited_print"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
