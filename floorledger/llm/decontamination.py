"""Benchmark contamination detection using a prefix-filtered set join. Uses only DataFrame functions.

Each window of a benchmark item is a set of shingles at fixed offsets. A document containing the window must
contain all of them, so with shingles ordered by rarity, the prefix filter only needs the rarest one. Only that
shingle is joined. Its offset gives the candidate window's start, and only the words in that span are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.llm.columns import ascii_lower, document_key, text_or_empty
from floorledger.llm.lookups import join_sparse, materialize_lookup
from floorledger.sources.scratch import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
SHINGLE_WORDS = 5
ADDED_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "contaminated")


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Annotate every row of ``docs`` with its overlap with ``benchmark`` (``item_id``, ``text``).

    Word comparison ignores ASCII case. A window is ``window_words`` consecutive words of an item, or the whole
    item if it is shorter. The added columns are:

    - ``n_words`` and ``n_hit``: the document's word count, and the number of words covered by any window match;
    - ``spans``: the zero-based start position and length in words of each match, sorted;
    - ``item_ids``: the IDs of items with a matching window, sorted;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of all words, matched.

    Null or empty text has no words, so such an item has no windows. An item with a null ID counts towards matches
    but is not listed, and duplicate IDs are listed once. Each row is evaluated on its own text, even if ``doc_id``
    is null or duplicated. Other columns pass through unless their names collide with an added column.
    """
    overlap = _compute_overlap(docs, benchmark, window_words).drop("n_words")
    # Count words before the join, so the text is not shuffled when the caller does not select it.
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("n_words")
    keyed_docs = docs.drop(*ADDED_COLUMNS).select(
        document_key(), F.struct("*").alias("row"), n_words
    )
    annotated = keyed_docs.join(materialize_lookup(overlap), "document", "left").select(
        "row.*",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return annotated.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, preserving all input columns regardless of name.

    This is cheaper than filtering its output, because only documents with a match are evaluated.
    """
    contaminated = (
        _compute_overlap(docs, benchmark, window_words)
        .filter(_is_contaminated(min_percent))
        .select("document")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return join_sparse(keyed_docs, contaminated, "document", "left_anti").select(
        "row.*"
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Compute ``n_words``, ``spans``, ``item_ids`` and ``n_hit`` for each ``document`` with a window match."""
    windows = materialize_lookup(_build_benchmark_windows(benchmark, window_words))
    matches = _verify_candidates(docs, _find_candidate_spans(docs, windows), windows)
    overlap = matches.groupBy("document", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    matched_positions = F.array_distinct(
        F.flatten(F.transform("spans", _span_positions))
    )
    return overlap.withColumn("n_hit", F.array_size(matched_positions).cast("long"))


def _is_contaminated(min_percent: int) -> Column:
    n_hit = F.col("n_hit")
    return (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))


def _tokenize() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD), 0).alias(
        "words"
    )


def _span_positions(span: Column) -> Column:
    return F.sequence(span["start"], span["start"] + span["length"] - 1)


def _phrase(words: Column, positions: Column) -> Column:
    return F.array_join(F.transform(positions, lambda position: words[position]), " ")


def _hash_shingles(words: Column, width: int) -> Column:
    """Hash the ``width``-word shingle starting at each position. Shingles near the end are truncated."""
    return F.transform(
        words,
        lambda _, position: F.xxhash64(
            *(F.get(words, position + n) for n in range(width))
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, with the window as a space-separated ``phrase``."""
    words = F.col("words")
    length = F.least(F.array_size(words), F.lit(window_words))
    starts = F.sequence(F.lit(0), F.array_size(words) - length)
    phrases = F.transform(
        starts, lambda start: _phrase(words, F.sequence(start, start + length - 1))
    )
    items = benchmark.select("item_id", _tokenize()).filter(F.array_size(words) > 0)
    return items.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def _find_candidate_spans(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find the ``spans`` in each ``document`` that contain a window's rarest shingle at the expected offset."""
    words = F.col("words")
    window_shingles = materialize(
        windows.select("phrase")
        .distinct()
        .withColumn("words", F.split("phrase", " "))
        .select(
            "phrase",
            F.array_size(words).alias("length"),
            _hash_shingles(words, SHINGLE_WORDS).alias("shingles"),
        )
        .select(
            "phrase",
            "length",
            F.posexplode_outer("shingles").alias("offset", "shingle"),
        )
        .filter(
            F.col("offset") <= F.greatest(F.col("length") - SHINGLE_WORDS, F.lit(0))
        )
    )
    postings = materialize(_postings(docs, window_shingles))
    start = F.col("position") - F.col("offset")
    return (
        join_sparse(
            postings, _select_rarest_shingles(window_shingles, postings), "shingle"
        )
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("document", F.col("n_words").cast("long").alias("n_words"))
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("spans"))
    )


def _postings(docs: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return every corpus position where a benchmark shingle starts."""
    short_lengths = (
        window_shingles.filter(F.col("length") < SHINGLE_WORDS)
        .select("length")
        .distinct()
    )
    widths = [SHINGLE_WORDS, *(row.length for row in short_lengths.collect())]
    shingled = docs.select(document_key(), _tokenize()).select(
        "document",
        F.array_size("words").alias("n_words"),
        F.concat(*(_hash_shingles(F.col("words"), width) for width in widths)).alias(
            "shingles"
        ),
    )
    exploded = shingled.select(
        "document", "n_words", F.posexplode_outer("shingles").alias("place", "shingle")
    )
    matched = join_sparse(
        exploded, window_shingles.select("shingle").distinct(), "shingle"
    )
    return matched.select(
        "document",
        "n_words",
        (F.col("place") % F.col("n_words")).alias("position"),
        "shingle",
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's rarest ``shingle`` in the corpus, with its ``offset`` and the window's ``length``.

    The result is deduplicated on these three columns to limit join fan-out, regardless of the number of items.
    """
    frequencies = window_shingles.join(
        materialize_lookup(postings.groupBy("shingle").count()), "shingle", "left"
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "length"
    )
    rarest = (
        frequencies.groupBy("phrase")
        .agg(F.min(sort_key).alias("rarest"))
        .select("rarest.*")
    )
    return rarest.filter(F.col("count") > 0).drop("count").distinct()


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return one row per ``document``, ``span`` and ``item_id`` where the span exactly matches an item's window."""

    def extract_phrase(span: Column) -> Column:
        return F.struct(
            span.alias("span"),
            _phrase(F.col("words"), _span_positions(span)).alias("phrase"),
        )

    candidate_docs = join_sparse(
        docs.select(document_key(), "text"), candidates, "document"
    )
    tokenized = candidate_docs.select("document", "n_words", "spans", _tokenize())
    return tokenized.select(
        "document", "n_words", F.inline_outer(F.transform("spans", extract_phrase))
    ).join(windows, "phrase")
