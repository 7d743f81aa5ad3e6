"""Document fingerprints that keep every word n-gram hash below a fixed threshold.

Because the threshold is the same for all texts, fingerprints can be merged by
union, and a short text's share in a long one is estimated as well as the
likeness of two equals.  Texts of few n-grams keep all of them, so that two short
texts are compared exactly; beside a longer text only those below the threshold count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dayloom.llm.expressions import word_list
from dayloom.llm.tables import attach
from dayloom.session import materialize

SHINGLE = 5
FRACTION = 0.25
FEW = 64  # texts of up to so many distinct n-grams keep them all
_LEAST = -(1 << 63)
SLICES = 64


def _threshold(fraction: float) -> Column:
    return F.lit(_LEAST + int(fraction * (1 << 64)))


def with_sketch(texts: DataFrame, text: str, name: str, length: int = SHINGLE, fraction: float = FRACTION) -> DataFrame:
    """Add ``name``: the text's distinct n-gram hashes below the threshold, or all if they are few, sorted.

    Words are lower-cased; fewer than ``length`` words are one n-gram, and an empty
    or null text has none.
    """
    words, hashes = f"{name}_words", f"{name}_hashes"
    at = lambda i, k: F.get(F.col(words), i + F.lit(k))
    grams = F.transform(
        F.sequence(F.lit(0), F.size(words) - F.lit(length)), lambda i: F.xxhash64(*[at(i, k) for k in range(length)])
    )
    grams = (
        F.when(F.size(words) >= length, grams)
        .when(F.size(words) > 0, F.array(F.xxhash64(F.concat_ws(" ", words))))
        .otherwise(F.array().cast("array<long>"))
    )
    texts = texts.withColumn(words, word_list(F.lower(F.col(text)))).withColumn(hashes, F.array_distinct(grams))
    low = F.filter(hashes, lambda h: h < _threshold(fraction))
    texts = texts.withColumn(name, F.sort_array(F.when(F.size(hashes) <= FEW, F.col(hashes)).otherwise(low)))
    return texts.drop(words, hashes)


def _comparable(a: Column, b: Column, fraction: float) -> tuple[Column, Column]:
    """Both sketches as they are if they hold all n-grams of their texts, else what of each is below the threshold.

    A sketch is known to be whole by a hash from the threshold on, or by being
    shorter than a text of more than ``FEW`` n-grams would leave it.
    """
    low = _threshold(fraction)
    whole = lambda s: (F.size(s) <= int(FEW * fraction / 8)) | (F.get(s, F.size(s) - 1) >= low)
    both = whole(a) & whole(b)
    cut = lambda s: F.when(both | (F.get(s, F.size(s) - 1) < low), s).otherwise(F.filter(s, lambda h: h < low))
    return cut(a), cut(b)


def likeness(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of common n-grams in all n-grams of two texts; null if there are none to compare."""
    a, b = _comparable(a, b, fraction)
    shared = F.size(F.array_intersect(a, b))
    return shared / F.nullif(F.size(a) + F.size(b) - shared, F.lit(0))


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of a's n-grams that b holds; null if a has none to compare."""
    a, b = _comparable(a, b, fraction)
    return F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of both texts together."""
    return F.sort_array(F.array_union(*_comparable(a, b, fraction)))


def as_text(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next greater ``doc_id``, the first after the last.

    Documents are dealt to small ordered groups by their ids (quantiles, evenly
    split).  Each group also gets the first document of the next group as a guest,
    so one window within the groups finds every successor.  Ids may be anywhere in
    64 bits.
    """
    marks = [i / SLICES for i in range(SLICES + 1)]
    bounds, n = documents.agg(F.percentile_approx("doc_id", marks, 10_000), F.count("*")).first()
    bounds = sorted(set(bounds or [0]))
    steps = n // (SLICES * 1000) + 1
    cuts = F.array(*[F.lit(b).cast("long") for b in bounds])
    piece = F.greatest(F.aggregate(cuts, F.lit(0), lambda s, b: s + (b <= F.col("doc_id")).cast("int")), F.lit(1))
    # In doubles, as differences of ids can pass 64 bits; rounding keeps the order of groups.
    low = F.get(cuts, F.col("slice") - 1).cast("double")
    width = F.coalesce(F.get(cuts, F.col("slice")).cast("double") - low, F.lit(1.0))
    step = F.floor((F.col("doc_id").cast("double") - low) / F.greatest(width, F.lit(1.0)) * steps)
    placed = documents.withColumn("slice", piece).withColumn("step", step)

    order = Window.orderBy("slice", "step")  # one row per group of about a thousand documents
    groups = placed.groupBy("slice", "step").agg(F.min("doc_id").alias("doc_id"))
    before = F.lag(F.struct("slice", "step")).over(order)
    last = F.last(F.struct("slice", "step")).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    guests = materialize(groups.select("doc_id", F.coalesce(before, last).alias("host")), "guests")
    guests = attach(documents, guests, "doc_id", "inner").select(*documents.columns, "host.*", F.lit(True).alias("guest"))

    inside = Window.partitionBy("slice", "step").orderBy("guest", "doc_id")
    both = placed.withColumn("guest", F.lit(False)).unionByName(guests)
    both = both.withColumns({f"next_{c}": F.lead(c).over(inside) for c in columns})
    return both.where("not guest").drop("slice", "step", "guest")


def fingerprinted_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, its successor, and the text with its second half taken from the successor.

    The last half of the code points (rounded down) gives way to as many of the
    next document's first ones, or all it has.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.  Null texts count as empty.  Where neither text has n-grams to
    compare, equal texts are 1 alike and others 0.  Ids must not repeat.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(with_sketch(texts, "text", "sketch"), ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - half)"), F.expr("substring(next_text, 1, half)"))
    texts = with_sketch(texts.withColumn("half", half).withColumn("edited", edited), "edited", "edited_sketch")
    alike = lambda sketch, text: F.coalesce(
        likeness(F.col("sketch"), F.col(sketch)), (F.col("text") == F.col(text)).cast("double")
    )
    return texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        alike("edited_sketch", "edited").alias("near_edited"),
        alike("next_sketch", "next_text").alias("near_next"),
    )
