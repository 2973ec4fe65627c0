"""Queries that run each corpus operator, with its production settings, on a full table from a data location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.decontamination import ContaminationScan
from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.html_text import extract_main_text
from tillworks.llm.jaccard_join import JaccardJoin
from tillworks.llm.language_id import fit_language_model, identify_languages
from tillworks.llm.packing import split_into_pieces, pack_pieces
from tillworks.llm.secret_scan import BASE_RULES, SecretScan
from tillworks.llm.token_shards import read_token_shards, write_token_shards
from tillworks.llm.tokens import Encoding
from tillworks.llm.url_filter import RULE_SCHEMA, classify_urls
from tillworks.llm.warc_reader import payload_digest, read_warc
from tillworks.llm.warc_writer import (
    ORIGINAL_PAGE_ID_HEADER,
    PAGE_ID_HEADER,
    write_warc,
)
from tillworks.scratch import make_scratch_path
from tillworks.session import create_local_dataframe
from tillworks.sources.locations import open_source

VOCABULARY_FILE = "word_bpe_49k.json"
# Crawl policy by site and section. These rules take precedence over the keyword patterns.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SITE_PRIORITY = 1
# Hostname keywords for gambling, pharmacy, spam and adult sites, and paths with no prose content.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCKED_PATHS = ("/cgi-bin/", "/wp-admin/", "/*.apk^", "/*.exe^")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_source(spark, data_dir).read(name)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContaminationScan(docs, benchmark).per_document()


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, treating the document as a repository and its source as the owner.

    Spans of base kinds cover the full match, including the name in an assignment. Other kinds span only the value.
    """
    scan = SecretScan(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    base_kinds = [rule.name for rule in BASE_RULES]

    def adjust_span_start(secret: Column) -> Column:
        start = F.when(
            secret["kind"].isin(base_kinds), secret["match_start"]
        ).otherwise(secret["start"])
        return secret.withField("start", start)

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    findings = scan.per_document().withColumn(
        "secrets", F.sort_array(F.transform("secrets", adjust_span_start))
    )
    return findings.select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, matching those with a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site ``rule`` that matches its URL, falling back to keyword patterns."""
    keyword_patterns = [
        *(f"*^{word}^*" for word in BLOCKED_HOST_WORDS),
        *(f"*{path}" for path in BLOCKED_PATHS),
    ]
    rules = [(*rule, SITE_PRIORITY) for rule in SITE_RULES.items()] + [
        (pattern, "block", 0) for pattern in keyword_patterns
    ]
    classified_pages = classify_urls(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
    )
    site_rule = F.when(F.col("priority") == SITE_PRIORITY, F.col("pattern"))
    return classified_pages.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for 4,096-token sequences, each with its token ``ids`` and their CRC-32 checksum."""
    pieces = split_into_pieces(
        docs, Encoding.from_file(VOCABULARY_FILE, end_id=2, by_word=True)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    return pack_pieces(
        build_checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed shards, then read them back and summarise each document."""
    output_dir = make_scratch_path(spark, "token-shards")
    encoding = Encoding.from_file(VOCABULARY_FILE, end_id=1, by_word=True)
    write_token_shards(read_table(spark, data_dir, "documents"), encoding, output_dir)
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarise each record."""
    output_dir = make_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    # A revisit record has no payload; its headers give the size and digest of the original response's payload.
    revisit_size = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("long")
    )
    revisit_digest = F.when(
        is_revisit, F.substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return read_warc(spark, output_dir).select(
        headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        revisit_size.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        revisit_digest.otherwise(payload_digest(F.col("payload"))).alias(
            "payload_digest"
        ),
        "record_type",
        headers[ORIGINAL_PAGE_ID_HEADER.lower()].cast("long").alias("refers_to"),
    )
