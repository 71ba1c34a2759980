"""Jobs that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs that train on labels hold
out one fold of the documents, so that their output can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    get,
    length,
    lower,
    lpad,
    size,
    to_json,
    when,
)

from ledgerlake.execution import new_scratch_path, repartition_across_cores
from ledgerlake.llm.collocations import top_collocations
from ledgerlake.llm.curve_packing import pack_along_curve
from ledgerlake.llm.decontamination import flag_contaminated
from ledgerlake.llm.exact_dedup import find_exact_duplicates
from ledgerlake.llm.fill_in_middle import build_infill_example, restore_document
from ledgerlake.llm.html_extraction import extract_articles
from ledgerlake.llm.language_id import train_language_model
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import score_quality
from ledgerlake.llm.simhash import near_duplicates
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.token_ids import TokenEncoder
from ledgerlake.llm.toxicity import ToxicityModel, train_toxicity
from ledgerlake.llm.vocabularies import (
    read_byte_pieces,
    read_word_pieces,
    resolve_tokenizer_path,
)
from ledgerlake.llm.warc_captures import assemble_captures, resolve_revisits
from ledgerlake.llm.warc_files import read_records, write_archives

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

WORD_PIECE_FILE = "piece_bpe_32k.model"
BYTE_PIECE_FILE = "byte_bpe_multi_50k.tiktoken"
TOKEN_ID_FILE = "byte_bpe_50k.json"

# Token id appended to every packed document.
END_OF_DOCUMENT = 0

# Pages have no fetch timestamp, but every WARC record requires a date.
DEFAULT_CAPTURE_TIME = "2025-06-30T00:00:00Z"


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack documents so each sequence has at most one per source and near-duplicate cluster."""
    docs = _load_texts(spark, data_dir, "documents")
    docs_with_lengths = docs.select(
        "doc_id", "text", "source", token_length(tokenizers)
    )
    clustered = near_duplicates(docs_with_lengths).withColumnRenamed(
        "component_id", "cluster_id"
    )
    return pack_documents(clustered, capacity)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and locate its offending sentences."""
    prediction = toxicity_model(spark, data_dir).score("text")
    return (
        _load_texts(spark, data_dir, "documents")
        .select("doc_id", prediction.alias("verdict"))
        .select(
            "doc_id",
            _is_toxicity_holdout(),
            "verdict.score",
            _predict_label("verdict.score", TOXICITY_THRESHOLD),
            size("verdict.sentences").alias("n_offending_sentences"),
            to_json("verdict.sentences").alias("offending_sentences"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using only positive labels for training."""
    is_held_out = _is_in_fold(5, 0)
    positive_labels = table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out
    )
    return score_quality(
        _load_texts(spark, data_dir, "documents"), positive_labels
    ).select(
        "doc_id",
        is_held_out,
        "score",
        _predict_label("score", QUALITY_THRESHOLD),
        "class_prior",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    articles = extract_articles(_load_texts(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster id."""
    return near_duplicates(
        _load_texts(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words, word-piece tokens and unknown words of every document."""
    counts = count_tokens(
        "text", read_word_pieces(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizers))
    )
    doc_counts = _load_texts(spark, data_dir, "documents").select(
        "doc_id", counts.alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


def warc_round_trip(
    spark: SparkSession, data_dir: str, archives: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and summarize each page's capture."""
    archives = archives or new_scratch_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), archives, DEFAULT_CAPTURE_TIME)
    details = when(col("record_type") == "metadata", col("payload").cast("string"))
    unused_columns = (
        "target_uri",
        "captured_at",
        "content_type",
        "http_head",
        "payload",
        "fault",
    )
    records = (
        read_records(spark, archives)
        .withColumn("details", details)
        .drop(*unused_columns)
    )

    def parse_page_id(metadata_col: str) -> Column:
        return from_json(get(metadata_col, 0)["details"], "page_id long")["page_id"]

    return resolve_revisits(assemble_captures(records)).select(
        parse_page_id("metadata").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        parse_page_id("original_metadata").alias("refers_to"),
        size("requests").alias("n_requests"),
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict the language of every document."""
    docs = _load_texts(spark, data_dir, "documents")
    is_held_out = _is_in_fold(5, 0)
    vocab = read_byte_pieces(resolve_tokenizer_path(BYTE_PIECE_FILE, tokenizers))
    prediction = train_language_model(docs.filter(~is_held_out), vocab).identify("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id", is_held_out, col("guess.language").alias("lang_pred"), "guess.score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    docs = _load_texts(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fill-in-the-middle example per document, with digests to verify the round trip."""
    examples = _load_texts(spark, data_dir, "documents").select(
        "doc_id", build_infill_example("doc_id", "text").alias("example")
    )
    return examples.select(
        "doc_id",
        *(f"example.{name}" for name in ("n", "form", "prefix_chars", "middle_chars")),
        col("example.sha256").alias("output_sha256"),
        restore_document("example.output", "example.form")["sha256"].alias(
            "restored_sha256"
        ),
    )


def curve_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack the documents' token ids into sequences, placing similar documents together."""
    encoder = TokenEncoder(
        resolve_tokenizer_path(TOKEN_ID_FILE, tokenizers), END_OF_DOCUMENT
    )
    return pack_along_curve(
        _load_texts(spark, data_dir, "documents"), encoder, capacity
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return top_collocations(_load_texts(spark, data_dir, "documents"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the held-out fold."""
    labels = table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity(table(spark, data_dir, "documents"), labels)


def token_length(tokenizers: str | None = None) -> Column:
    """Return the token count of the ``text`` column as ``n_tokens``."""
    vocab = read_word_pieces(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizers))
    return count_tokens("text", vocab)["n_tokens"].alias("n_tokens")


def _load_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_across_cores(table(spark, data_dir, name))


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(3, 1)


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``; null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def _predict_label(score_col: str, threshold: float) -> Column:
    return (col(score_col) >= threshold).cast("int").alias("predicted")
