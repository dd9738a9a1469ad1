"""Benchmark decontamination as a prefix-filtered set join, in built-in functions only.

A window of a benchmark item is a set of shingles, all of which a document must contain. For full containment the
necessary prefix is one shingle, so each window is joined on the one that is rarest in the corpus. Length and
position bounds then say where the window would have to stand, and the words there are compared exactly.

The corpus is read once and never shuffled. Only the places that pass a bit filter of the benchmark's shingles leave
the scan. The filter has a fixed largest size, so it can be broadcast however large the benchmark is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.staging import (
    with_row_key,
    materialize_lookup,
    row_key,
    materialize,
)
from ledgerwatch.llm.words import PLAIN_WORD_PATTERN, extract_lowercase_words

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A window is cut into shingles of the largest of these lengths that it can hold.
_SHINGLE_LENGTHS = (8, 4, 2, 1)
_BLOOM_FILTER_ROWS = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the whole
    of a shorter item. A word is hit if it lies in an occurrence of a window; ``spans`` are the runs of such words,
    counted from 0 and without their end. A document with a hit is contaminated from ``min_hit_percent`` of its words.

    Null and empty texts have no words, on either side. An item with a null id hits words but is not listed, and a
    repeated item is listed once. Documents with null or repeated ids are each judged by their own text. Other columns
    are ignored. Texts of any length are searched whole. An empty benchmark hits nothing; no documents give no rows.
    """
    return _score_contamination(docs, benchmark, window_words, min_hit_percent).drop(
        "row_key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """The rows that ``find_contamination`` does not call contaminated, with all their columns."""
    contaminated = (
        _score_contamination(docs, benchmark, window_words, min_hit_percent)
        .filter("contaminated")
        .select("row_key")
    )
    return (
        with_row_key(docs)
        .join(materialize_lookup(contaminated, "contaminated"), "row_key", "left_anti")
        .select("row.*")
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    shingles = windows.withColumn(
        "offset", F.explode(F.expr("sequence(0, size(window) - length)"))
    ).withColumn("shingle", F.expr("xxhash64(slice(window, offset + 1, length))"))
    lengths = sorted(windows.agg(F.collect_set("length")).first()[0]) or [
        _SHINGLE_LENGTHS[0]
    ]
    scanned = materialize(
        _find_shingle_candidates(docs, shingles, lengths, window_words),
        "benchmark-sightings",
    )
    sightings = scanned.filter("shingle is not null")

    occurrences = _find_window_matches(
        sightings,
        materialize(_select_rarest_shingles(shingles, sightings), "window-prefixes"),
    )
    hits = materialize(_merge_matches(occurrences), "benchmark-hits")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return (
        scanned.filter("opens_document")
        .join(hits, "row_key", "left")
        .select(
            "row_key",
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows of each item, with the ``length`` of their shingles."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select(
            "item_id", extract_lowercase_words(PLAIN_WORD_PATTERN).alias("words")
        )
        .withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .filter("size(window) > 0")
        .distinct()
        .withColumn(
            "length",
            F.coalesce(*(F.when(F.size("window") >= n, n) for n in _SHINGLE_LENGTHS)),
        )
    )


def _find_shingle_candidates(
    docs: DataFrame, shingles: DataFrame, lengths: list[int], window_words: int
) -> DataFrame:
    """The places where a benchmark shingle may stand, with the words around them, and one opening row per document."""
    bit_filter = shingles.groupBy(_bloom_filter_row()).agg(
        F.bit_or(_bloom_filter_mask()).alias("set_bits")
    )
    places = (
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            extract_lowercase_words(PLAIN_WORD_PATTERN).alias("words"),
        )
        .withColumn(
            "position", F.explode(F.expr("sequence(0, greatest(size(words) - 1, 0))"))
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("shingle", F.expr("xxhash64(slice(words, position + 1, length))"))
        .select("*", _bloom_filter_row())
        .join(F.broadcast(bit_filter), "filter_row", "left")
    )
    passes = F.col("set_bits").isNotNull() & (
        F.col("set_bits").bitwiseAND(_bloom_filter_mask()) == _bloom_filter_mask()
    )
    opens_document = (F.col("position") == 0) & (F.col("length") == lengths[0])
    n_before = F.least("position", window_words - F.col("length"))
    context = F.slice(
        "words", F.col("position") - n_before + 1, n_before + window_words
    )
    return places.filter(passes | opens_document).select(
        "row_key",
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        opens_document.alias("opens_document"),
        F.when(passes, F.col("shingle")).alias("shingle"),
        "position",
        n_before.alias("n_before"),
        F.when(passes, context).alias("context"),
    )


def _bloom_filter_row() -> Column:
    return F.col("shingle").bitwiseAND(_BLOOM_FILTER_ROWS - 1).alias("filter_row")


def _bloom_filter_mask() -> Column:
    """Three of the 64 bits in a shingle's row of the filter."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )


def _select_rarest_shingles(shingles: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each window with its rarest shingle. A window drops out here if the corpus lacks one of its shingles."""
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    return (
        shingles.join(sightings.groupBy("shingle").count(), "shingle", "left")
        .groupBy("window")
        .agg(F.min(rarity).alias("rarest"), F.collect_set("item_id").alias("item_ids"))
        .filter("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", "window", "item_ids")
    )


def _find_window_matches(sightings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Where a window really stands in a document, from word ``start`` to word ``last``."""
    return (
        sightings.join(prefixes, "shingle")
        .filter("size(window) <= n_words")
        .withColumn("start", F.expr("position - offset"))
        .withColumn("last", F.expr("start + size(window) - 1"))
        .filter("offset <= n_before and last < n_words")
        .filter(
            "slice(context, greatest(n_before - offset, 0) + 1, size(window)) = window"
        )
    )


def _merge_matches(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences, which are bounded by its own length."""
    gathered = occurrences.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "last")).alias("places"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    hit = F.flatten(
        F.transform("places", lambda place: F.sequence(place["start"], place["last"]))
    )
    return (
        gathered.withColumn("hit", F.sort_array(F.array_distinct(hit)))
        .withColumn("after_hit", F.transform("hit", lambda word: word + 1))
        .withColumns(
            {
                "start": F.array_except("hit", "after_hit"),
                "end": F.array_except("after_hit", "hit"),
            }
        )
        .select(
            "row_key",
            F.size("hit").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
            F.arrays_zip("start", "end").alias("spans"),
        )
    )
