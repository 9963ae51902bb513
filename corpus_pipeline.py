"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the documents, labels and
benchmark. All stages except the last preserve the input schema, including extra columns with
arbitrary names. Nulls in those columns pass through, text is never truncated, and empty input
produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, decontamination, pii, queries, simhash, toxicity
from larder.llm.batches import encode_utf8
from larder.llm.corpus import read_corpus_table
from larder.runtime import materialize, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability above 0.5. Null text is scored as an empty string."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id.

    Only one row is kept even if that id is duplicated. Null, empty and blank texts form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_windows(spark, sf_dir)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for the modified rows.

    No rows are dropped, and null text stays null.
    """
    redacted_text = pii.redact(docs["text"], pii.fit_pii_model(docs))
    redacted_df = docs.select(F.struct("*").alias("row"), redacted_text.alias("text"))
    is_changed = redacted_df["text"] != redacted_df["row.text"]
    n_chars = F.when(is_changed, F.length("text")).otherwise(redacted_df["row.n_chars"])
    updated_row = (
        redacted_df["row"]
        .withField("text", redacted_df["text"])
        .withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``. Null text yields no tokens.

    ``round_trips`` is true when the token ids decode back to the text's UTF-8 bytes.
    """
    tokenized = bpe.round_trip("text", queries.load_default_vocabulary())
    return docs.select(
        "doc_id",
        tokenized["ids"].alias("token_ids"),
        F.size(tokenized["ids"]).cast("long").alias("n_tokens"),
        (tokenized["decoded"] == encode_utf8("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, materializing each result to storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
