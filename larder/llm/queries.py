"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``.

Long outputs are reported as SHA-256 digests. Where a result can be expressed in DuckDB, the
equivalent SQL follows the query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    bpe,
    decontamination,
    language,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from larder.llm.batches import encode_utf8
from larder.llm.corpus import empty_if_null, read_corpus_table
from larder.llm.neighbours import find_nearest_neighbours
from larder.llm.pii_candidates import STRICT_PATTERNS
from larder.llm.substrings import remove_repeated_passages
from larder.llm.training import sample_examples

NUM_SHARDS = 16
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Grades: 0 = junk, 1 = well-formed but toxic prose, 2 = well-formed, non-toxic prose.
GRADES, SOUND_PROSE = 3, 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
BENCHMARK_WINDOW_WORDS, BENCHMARK_SLOP = 10, 2
PASSAGE_WINDOW_WORDS = 20


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17.

    The 17th shard starts a new region, so no rows move between existing shards.
    """
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.with_placement(
        doc_stats, sharding.build_uniform_layout(NUM_SHARDS)
    )
    rebalanced_shard = sharding.assign_shard(
        "doc_id", sharding.build_uniform_layout(NUM_SHARDS + 1)
    )
    return sharded.withColumn("grown_shard", rebalanced_shard)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with an id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    neighbours = find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


NEAREST_EMBEDDINGS_SQL = f"""
WITH usable AS (
    SELECT vec_id, min(embedding::DOUBLE[]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    result = bpe.round_trip("text", load_default_vocabulary())
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        F.size(result["ids"]).cast("long").alias("n_tokens"),
        _sha256(F.array_join(result["ids"].cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(result["decoded"]).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be well-formed prose."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_non_toxic = F.coalesce(F.col("toxic") == 0, F.lit(True))
    grade = (F.col("quality") != 0).cast("int") * (
        SOUND_PROSE + is_non_toxic.cast("int")
    )
    examples = sample_examples(docs, _load_training_labels(spark, data_dir), grade)
    graded = quality.with_quality(
        docs, quality.fit_quality_model(examples, GRADES), SOUND_PROSE
    )
    return graded.select(
        "doc_id", _is_held_out(), "expected_grade", "tail_probability", "selected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's ``is_certain`` PII spans by kind and list all spans to be redacted."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", pii.find_spans(docs["text"], pii.fit_pii_model(docs)).alias("found")
    )
    certain_spans = F.filter("found", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STRICT_PATTERNS),
        _sha256(format_spans(certain_spans)).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return simhash.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    ).select(
        F.col("row_key.id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exactly matched words and benchmark items per document, plus near-match-only items."""
    index = decontamination.build_index(read_corpus_table(spark, data_dir, "documents"))
    windows = load_benchmark_windows(spark, data_dir)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return decontamination.build_contamination_report(
        index, windows, BENCHMARK_SLOP
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(items).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# Covers only the exact matches of ``benchmark_contamination``: every column but ``n_near_items``.
EXACT_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_TERMS_SQL} AS terms FROM documents
), items AS (
    SELECT item_id, {_TERMS_SQL} AS terms, least(len(terms), {BENCHMARK_WINDOW_WORDS}) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
           unnest([terms[i + 1 : i + size] FOR i IN range(len(terms) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), ahead AS (
    SELECT row, start, list(term) OVER (
        PARTITION BY row ORDER BY start
        ROWS BETWEEN CURRENT ROW AND {BENCHMARK_WINDOW_WORDS - 1} FOLLOWING) AS run
    FROM (SELECT row, unnest(range(len(terms))) AS start, unnest(terms) AS term FROM docs)
), runs AS (
    SELECT row, size, start, run[1:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM runs JOIN windows USING (size, phrase))
    GROUP BY row
)
SELECT doc_id, len(terms) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    score = train_toxicity_model(spark, data_dir).score("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", _is_held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using text likelihoods estimated from all documents."""
    model = language.fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return language.identify_languages(
        read_corpus_table(spark, data_dir, "pages"), model
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus and summarize the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(empty_if_null("text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(docs, PASSAGE_WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY row ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {PASSAGE_WINDOW_WORDS - 1} FOLLOWING) AS run
    FROM (SELECT row, doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
), judged AS (
    SELECT row, place, word, len(run) = {PASSAGE_WINDOW_WORDS}
           AND rank() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (FROM judged QUALIFY NOT bool_or(is_repeat) OVER (
        PARTITION BY row ORDER BY place ROWS {PASSAGE_WINDOW_WORDS - 1} PRECEDING))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row)
"""


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(
        sample_examples(docs, _load_training_labels(spark, data_dir), "toxic")
    )


def load_benchmark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table in ``data_dir`` and split it into sliding word windows."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.build_benchmark_windows(benchmark, BENCHMARK_WINDOW_WORDS)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    """Flag the 20% of ids whose labels are excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
