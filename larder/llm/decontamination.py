"""Detect benchmark contamination in a corpus using a positional inverted index.

The index stores one posting per word of the corpus. A benchmark window is matched by intersecting
its terms' posting lists, each shifted by the term's offset. The two rarest terms are intersected
first, so the long lists of common words are only checked in the few remaining candidate documents.
A term is the 64-bit hash of a word. Only built-in DataFrame operations are used.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.corpus import filter_by_keys, join_lookup, empty_if_null, row_key
from larder.runtime import materialize, scratch_folder

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Positions are bucketed by this many words, turning a range join into an equi-join on a few keys.
_POSITION_BUCKET_SIZE = 64
# Fit a row group's whole vocabulary in the dictionary page, so Parquet dictionary-encodes all terms.
_INDEX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 * 1024**2),
}
_DOCUMENT_KEY_COLUMNS = ["id", "text_hash"]


def build_index(
    docs: DataFrame,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write a posting ``(term, id, text_hash, position)`` for every word and return the index.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. Each row
    ends with a sentinel posting whose term is null and whose position is the word count; a null
    text has only the sentinel. ``path`` must be a new directory and can be reloaded with
    ``spark.read.parquet`` for later benchmarks. If omitted, the index lasts for the application.
    """
    key = row_key(docs, id_column, text_column)
    words = F.array_append(_tokenize(docs[text_column]), F.lit(None))
    term = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
    postings = (
        docs.select(
            *(key[name].alias(name) for name in _DOCUMENT_KEY_COLUMNS),
            words.alias("words"),
        )
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            F.posexplode_outer("words").alias("position", "word"),
        )
        .select(term.alias("term"), *_DOCUMENT_KEY_COLUMNS, "position")
    )
    path = path or f"{scratch_folder(docs.sparkSession, 'index').path}/postings"
    postings.write.options(**_INDEX_WRITE_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def build_benchmark_windows(
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the distinct ``(item_id, phrase)`` pairs from a sliding window over each item.

    A phrase is ``window_words`` consecutive words joined by spaces, or all words of a shorter item.
    Items without words produce no rows. ``phrase_id`` is the hash of the phrase.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    terms = _tokenize(benchmark[text_column])
    items = benchmark.select(
        benchmark[id_column].alias("item_id"), terms.alias("terms")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda i: F.array_join(F.slice("terms", i, window_words), " ")
    )
    windows = items.select("item_id", F.explode(phrases).alias("phrase"))
    distinct_windows = windows.filter(F.col("phrase") != "").distinct()
    return materialize(distinct_windows.withColumn("phrase_id", F.xxhash64("phrase")))


def find_phrases(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Find all benchmark window matches, with their ``id``, ``text_hash`` and ``phrase_id``.

    A match is an occurrence of the phrase's rarest term with every other term within ``slop`` words
    of its expected position. It is ``exact`` if all terms are at their expected positions (always
    true when ``slop`` is 0), in which case it spans the words ``[start, end)``. Rows with the same
    id and text are treated as one document.
    """
    if slop < 0:
        raise ValueError("The slop must not be negative.")
    terms = materialize(_explode_phrase_terms(windows))
    postings = join_lookup(
        index, terms.select("term").distinct(), ["term"], "id", "semi"
    )
    candidates = materialize(
        _find_candidate_matches(postings, _select_anchor_terms(terms, postings), slop)
    )

    candidate_hashes = candidates.select("text_hash").distinct()
    candidate_postings = join_lookup(
        postings, candidate_hashes, ["text_hash"], "id", "semi"
    )
    expected_terms = join_lookup(candidates, terms, ["phrase_id"], "id")
    matched_terms = _join_within_slop(
        expected_terms, F.col("start") + F.col("offset"), candidate_postings, slop
    )
    length = F.col("length")
    is_complete = F.size(F.collect_set("offset")) == length
    is_exact = (
        F.size(F.collect_set(F.when(F.col("shift") == 0, F.col("offset")))) == length
    )
    return (
        matched_terms.groupBy(*_DOCUMENT_KEY_COLUMNS, "phrase_id", "start", length)
        .agg(is_complete.alias("is_complete"), is_exact.alias("exact"))
        .filter("is_complete")
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "phrase_id",
            "start",
            (F.col("start") + length).alias("end"),
            "exact",
        )
    )


def build_contamination_report(
    index: DataFrame, windows: DataFrame, slop: int = 0
) -> DataFrame:
    """Return ``id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` for each indexed row.

    ``n_hit`` counts the words covered by an exact match of any benchmark window. ``items`` lists
    the sorted ids of items with an exact match, and ``near_items`` those that only match within
    ``slop``. Items with a null id count towards ``n_hit`` but are not listed. Duplicate rows each
    get the same result, null or empty texts have no words, and an empty benchmark matches nothing.
    """
    matches = materialize(find_phrases(index, windows, slop))
    window_spec = Window.partitionBy(_DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", max_previous_end), F.lit(0)
    )
    hit_counts = matches.filter("exact").select(
        *_DOCUMENT_KEY_COLUMNS, new_hit_count.alias("newly_hit")
    )
    matched_items = join_lookup(
        matches, windows.select("phrase_id", "item_id"), ["phrase_id"], "id"
    )

    exact_items = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id"))))
    match_summary = (
        hit_counts.unionByName(matched_items, allowMissingColumns=True)
        .groupBy(_row_key())
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            exact_items.alias("items"),
            F.array_except(F.array_sort(F.collect_set("item_id")), exact_items).alias(
                "near_items"
            ),
        )
    )
    doc_lengths = index.filter(F.col("term").isNull()).select(_row_key(), "position")
    return doc_lengths.join(match_summary, "row_key", "left").select(
        "row_key.id",
        F.col("position").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce("near_items", F.array()).alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns."""
    scratch_dir = scratch_folder(docs.sparkSession, "index")
    try:
        index = build_index(
            docs, f"{scratch_dir.path}/postings", id_column, text_column
        )
        contaminated_keys = (
            find_phrases(index, windows, slop).select(_row_key()).distinct()
        )
        return filter_by_keys(
            docs, row_key(docs, id_column, text_column), contaminated_keys, "anti"
        )
    finally:
        scratch_dir.discard()


def _tokenize(text: Column) -> Column:
    normalized = F.translate(
        empty_if_null(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _explode_phrase_terms(windows: DataFrame) -> DataFrame:
    """Explode distinct phrases to one row per ``term``, with ``offset`` and phrase ``length``."""
    words = F.split("phrase", " ")
    terms = F.posexplode(F.transform(words, lambda word: F.xxhash64(word))).alias(
        "offset", "term"
    )
    phrases = windows.select("phrase_id", "phrase").distinct()
    return phrases.select("phrase_id", F.size(words).alias("length"), terms)


def _row_key() -> Column:
    return F.struct(_DOCUMENT_KEY_COLUMNS).alias("row_key")


def _select_anchor_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each phrase's two rarest terms, with the rarest's ``offset`` and their ``distance``.

    A single-term phrase uses its term twice. Phrases with a term not in the corpus are dropped.
    """
    term_counts = join_lookup(
        terms, postings.groupBy("term").count(), ["term"], "phrase_id", "left"
    )
    by_frequency = F.array_sort(F.collect_list(F.struct("count", "term", "offset")))
    ranked = term_counts.groupBy("phrase_id").agg(by_frequency.alias("ranked"))
    first = F.col("ranked")[0]
    second = F.coalesce(F.get("ranked", 1), first)
    return ranked.filter(first["count"].isNotNull()).select(
        "phrase_id",
        first["offset"].alias("offset"),
        first["term"].alias("rarest"),
        second["term"].alias("term"),
        (second["offset"] - first["offset"]).alias("distance"),
    )


def _find_candidate_matches(
    postings: DataFrame, anchor_terms: DataFrame, slop: int
) -> DataFrame:
    """Find candidate ``start`` positions for each phrase from its two rarest terms."""
    phrase_anchors = materialize(anchor_terms)
    pair_columns = ["rarest", "term", "distance"]
    rare_terms = phrase_anchors.select(
        F.explode(F.array("rarest", "term")).alias("term")
    ).distinct()
    # Deduplicate so that postings from duplicate rows do not fan out in the self-join.
    rare_postings = materialize(
        join_lookup(postings, rare_terms, ["term"], "id", "semi").distinct()
    )
    # Overlapping windows usually share their two rarest terms, so intersect each pair only once.
    anchor_postings = rare_postings.withColumnsRenamed(
        {"term": "rarest", "position": "anchor"}
    )
    anchors = join_lookup(
        anchor_postings,
        phrase_anchors.select(pair_columns).distinct(),
        ["rarest"],
        "id",
    )
    pair_matches = _join_within_slop(
        anchors, F.col("anchor") + F.col("distance"), rare_postings, slop
    )
    start = (F.col("anchor") - F.col("offset")).alias("start")
    return (
        join_lookup(pair_matches, phrase_anchors, pair_columns, "id")
        .select(*_DOCUMENT_KEY_COLUMNS, "phrase_id", start)
        .distinct()
    )


def _join_within_slop(
    expected_terms: DataFrame, expected_pos: Column, postings: DataFrame, slop: int
) -> DataFrame:
    """Join terms to postings within ``slop`` of ``expected_pos``; ``shift`` is the difference."""
    buckets = F.sequence(
        F.floor((expected_pos - slop) / _POSITION_BUCKET_SIZE),
        F.floor((expected_pos + slop) / _POSITION_BUCKET_SIZE),
    )
    bucket = F.floor(F.col("position") / _POSITION_BUCKET_SIZE).alias("stretch")
    bucketed_postings = postings.select(_row_key(), "term", bucket, "position")
    # Both sides grow with the corpus, so force a sort-merge join instead of a broadcast.
    return (
        expected_terms.select("*", _row_key(), F.explode(buckets).alias("stretch"))
        .join(bucketed_postings.hint("merge"), ["row_key", "term", "stretch"])
        .withColumn("shift", F.col("position") - expected_pos)
        .filter(F.abs("shift") <= slop)
        .select(*expected_terms.columns, "shift")
    )
