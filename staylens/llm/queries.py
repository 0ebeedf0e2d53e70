"""Queries that run the corpus operators with default settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import tables
from staylens.llm.byte_bpe import decode_documents, encode_documents, load_ranks
from staylens.llm.decontamination import find_benchmark_overlaps
from staylens.llm.exact_dedup import find_exact_duplicates
from staylens.llm.jaccard_join import find_near_duplicates
from staylens.llm.language_id import identify_languages, train_language_filters
from staylens.llm.quality import score_quality, train_quality_model
from staylens.llm.token_files import read_token_files, write_token_files
from staylens.llm.toxicity import score_toxicity, train_toxicity_model
from staylens.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages
from staylens.workspace import new_work_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page using the URL rules, falling back to its host's link graph scores."""
    return classify_pages(tables.pages(spark, data_dir), URL_RULES)


def token_file_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = output_dir or new_work_folder(spark, "token-files")
    write_token_files(
        tables.documents(spark, data_dir),
        tables.resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
        output_dir,
    )
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep from it."""
    return find_exact_duplicates(tables.documents(spark, data_dir))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, verbatim or with substituted numbers, names and units."""
    return find_benchmark_overlaps(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(tables.documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the corpus itself."""
    docs = tables.documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = tables.documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = train_toxicity_model(docs, tables.labels(spark, data_dir).where(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = tables.documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        docs, train_language_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    ranks = load_ranks(tables.resolve_tokenizer_path(BPE_RANKS_FILE))
    decoded = decode_documents(
        encode_documents(tables.documents(spark, data_dir), ranks), ranks
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
