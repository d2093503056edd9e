"""Detect benchmark passages in a corpus with a prefix-filtered set join, using only built-in functions.

Each *window* of a benchmark item is treated as a set of word shingles. A document that contains the window contains
all of them, so the prefix filter needs only one shingle: the window's rarest. Joining on that shingle yields few
candidates even if the rest of the window consists of common phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.words import tokenize_words
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.sources.scratch import store, materialize_result

BLOOM_FILTER_BLOCKS = 1 << 22

# Per-row overhead in a join's hash table, excluding strings and arrays.
_ROW_BYTES = 48


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter.
    A document is contaminated if it has a window match and matches cover at least ``percent`` percent of its words.
    ``shingle_words`` only affects performance and does not change the result.
    """

    window_words: int = 13
    percent: int = 5
    shingle_words: int = 5


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``n_hit`` counts the words covered by any window match,
    and ``item_ids`` holds the sorted, distinct ids of the matched items. Null texts have no words, and items without
    words have no windows. Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``. Each row of
    ``docs`` is evaluated independently, including duplicates and rows with a null key; other columns are ignored.

    The corpus is scanned once. Nearly all shingles absent from the benchmark are filtered out before the shuffle.
    """
    texts = docs.select(col(key).alias("key"), col(text_col).alias("text"))
    overlap = materialize_result(
        docs.sparkSession, lambda: _compute_overlap(texts, benchmark, config)
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= config.percent * col("n_words")
    )
    return overlap.select(
        col("key").alias(key),
        "n_words",
        "n_hit",
        "item_ids",
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated.

    Clean rows are returned unchanged, even if they share a key with a contaminated row.
    """
    row_id = struct(col(key).alias("key"), xxhash64(text_col).alias("digest"))
    keyed_docs = docs.select(
        row_id.alias("id"), col(text_col).alias("text"), struct("*").alias("row")
    )
    contaminated_ids = (
        compute_benchmark_overlap(keyed_docs, benchmark, config, key="id")
        .filter("contaminated")
        .select("id")
    )
    return broadcast_or_salt(
        keyed_docs.drop("text"), Lookup(contaminated_ids, "id", "left_anti")
    ).select("row.*")


def _compute_overlap(
    texts: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    windows = store(_build_windows(benchmark, config))
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    postings = store(_build_postings(texts, windows, widths or [config.shingle_words]))
    shingle_postings = postings.filter(isnotnull("shingle")).drop("key")

    matches = _find_window_matches(
        shingle_postings, _select_rarest_shingles(windows, shingle_postings), config
    )
    item_lookup = Lookup(windows.select("window", "item_id"), "window")
    hits = _aggregate_hits(
        broadcast_or_salt(matches, item_lookup, octet_length("window") + _ROW_BYTES)
    )
    documents = (
        postings.filter(isnull("shingle"))
        .select("doc", "key", "n_words")
        .join(hits, "doc", "left")
    )
    return documents.withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "item_ids": coalesce("item_ids", array())}
    )


def _build_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return distinct ``item_id, window`` pairs with each window's ``length`` and ``shingles`` of ``width`` words."""
    tokenized = benchmark.select(
        "item_id", tokenize_words("text").alias("words")
    ).filter(size("words") > 0)
    length = least(size("words"), lit(config.window_words))
    windows = tokenized.select(
        "item_id", explode(_word_ngrams(col("words"), length)).alias("window")
    ).distinct()
    with_length = windows.withColumn("words", split("window", " ")).withColumn(
        "length", size("words")
    )
    with_width = with_length.withColumn(
        "width", least("length", lit(config.shingle_words))
    )
    return with_width.withColumn(
        "shingles", _word_ngrams(col("words"), col("width"))
    ).drop("words")


def _word_ngrams(words: Column, length: Column) -> Column:
    """Return all n-grams of ``length`` words as strings. ``words`` must have at least ``length`` elements."""
    starts = sequence(lit(1), size(words) - length + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _build_postings(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``doc, key, n_words, shingle, position`` for each occurrence of a benchmark shingle in a document.

    Each document also gets a sentinel row with a null shingle, so listing all documents needs no second corpus scan.
    """
    tokenized = texts.select(
        monotonically_increasing_id().alias("doc"),
        "key",
        tokenize_words("text").alias("words"),
    )
    # Zipping shifted arrays supports codegen, unlike a lambda. The prepended empty string becomes the sentinel row.
    padded = tokenized.select(
        "doc",
        "key",
        size("words").cast("long").alias("n_words"),
        array_prepend("words", "").alias("words"),
    )
    shifted = [
        F.slice("words", shift + 1, size("words")).alias(f"word{shift}")
        for shift in range(widths[-1])
    ]
    ngrams = padded.select(
        "doc", "key", "n_words", posexplode(arrays_zip(*shifted)).alias("place", "run")
    )

    def build_shingle(width: int) -> Column:
        words = [col(f"run.word{shift}") for shift in range(width)]
        return when((col("place") > 0) & isnotnull(words[-1]), concat_ws(" ", *words))

    shingles = ngrams.select(
        "*", posexplode(array(*map(build_shingle, widths))).alias("variant", "shingle")
    ).drop("run")
    is_sentinel = (col("place") == 0) & (col("variant") == 0)
    vocabulary = windows.select(
        explode("shingles").alias("shingle"), lit(True).alias("shared")
    ).distinct()
    flagged = broadcast_or_salt(
        _sieved(shingles, vocabulary).filter(
            is_sentinel | (isnotnull("shingle") & col("passes"))
        ),
        Lookup(vocabulary, "shingle", "left"),
        octet_length("shingle") + _ROW_BYTES,
    )
    position = (col("place") - 1).alias("position")
    return flagged.filter(is_sentinel | col("shared")).select(
        "doc", "key", "n_words", "shingle", position
    )


def _sieved(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a Bloom filter flag, ``passes``, that is true for every vocabulary shingle and a few false positives.

    The filter has at most ``BLOOM_FILTER_BLOCKS`` rows, so it can be broadcast regardless of the benchmark's size.
    """
    block = pmod(shiftright("digest", 18), BLOOM_FILTER_BLOCKS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )

    def add_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("digest", xxhash64("shingle")).withColumns(
            {"block": block, "bits": bitmask}
        )

    bloom_filter = (
        add_hash_columns(vocabulary).groupBy("block").agg(bit_or("bits").alias("holes"))
    )
    return (
        add_hash_columns(shingles)
        .join(broadcast(bloom_filter), "block", "left")
        .withColumn("passes", expr("bits & holes = bits"))
    )


def _select_rarest_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``, dropping the window if the corpus lacks it."""
    distinct_windows = windows.drop("item_id", "width").distinct()
    window_shingles = distinct_windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    with_counts = window_shingles.join(
        postings.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest = with_counts.groupBy(*distinct_windows.columns).agg(
        F.min(struct("count", "shingle", "offset")).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").select(
        *distinct_windows.columns, "rarest.shingle", "rarest.offset"
    )


def _find_window_matches(
    postings: DataFrame, prefixes: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc, window, start, end`` wherever a document contains all of a window's shingles in sequence."""
    max_offset = max(config.window_words - config.shingle_words, 0)
    neighbor_frame = (
        Window.partitionBy("doc")
        .orderBy("position")
        .rangeBetween(-max_offset, max_offset)
    )
    with_neighbors = postings.withColumn(
        "nearby", collect_list(struct("position", "shingle")).over(neighbor_frame)
    )
    prefix_bytes = (config.shingle_words + 2) * (octet_length("window") + _ROW_BYTES)
    candidates = broadcast_or_salt(
        with_neighbors, Lookup(prefixes, "shingle"), prefix_bytes
    )

    start = col("position") - col("offset")
    end = start + col("length")
    in_bounds = (
        (col("length") <= col("n_words")) & (start >= 0) & (end <= col("n_words"))
    )
    expected_postings = transform(
        "shingles",
        lambda shingle, i: struct(
            (start + i).alias("position"), shingle.alias("shingle")
        ),
    )
    has_all_shingles = forall(
        expected_postings, lambda posting: array_contains("nearby", posting)
    )
    return candidates.filter(in_bounds & has_all_shingles).select(
        "doc", "window", start.alias("start"), end.alias("end")
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Count the words covered by matches and collect the matched item ids for each ``doc``."""
    preceding_frame = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_frame)), lit(0)
    )
    by_document = matches.withColumn("covered", newly_covered).groupBy("doc")
    return by_document.agg(
        F.sum("covered").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
