"""Corpus operators with production parameters, run on the ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from pannier.llm.embedding_duplicates import cluster_embedding_duplicates
from pannier.llm.line_dedup import remove_repeated_lines
from pannier.llm.mixing import Mixture, mix_sources
from pannier.llm.near_duplicates import cluster_near_duplicates
from pannier.llm.packing import pack_by_retrieval
from pannier.llm.quality import QualityModel, score_quality, train_quality_model
from pannier.llm.secret_findings import bootstrap_findings
from pannier.llm.secret_rules import RULES
from pannier.llm.secret_scan import scan_secrets, train_secret_model
from pannier.llm.sharding import write_shuffled_shards
from pannier.llm.toxicity import score_toxicity, train_toxicity_model
from pannier.sources.tables import Tables, read_table
from pannier.workspace import new_scratch_path

NUM_SHARDS = 40

# Minimum probability for a document to be classified as high quality or as toxic.
DECISION_THRESHOLD = 0.3

# Predicates selecting the documents held out of each classifier's training set for evaluation.
QUALITY_HELD_OUT = "ifnull(crc32(string(doc_id)) % 5 = 0, false)"
TOXICITY_HELD_OUT = "ifnull(crc32(string(doc_id)) % 4 = 2, false)"

# Size of a shard record, excluding its text.
RECORD_HEADER_BYTES = 16

# Curated sources by domain. Every other source belongs to the web crawl.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}

# Target mixture weights. Sources with the same domain and language are weighted equally.
TARGET_WEIGHTS = {
    "domain": {"web": 9, "books": 4, "news": 4, "forums": 3},
    "lang": {"en": 3, "de": 1, "es": 1, "fr": 1},
}


def quality_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs = read_table(spark, tables, "documents")
    return _select_predictions(
        score_quality(docs, fit_quality_classifier(docs, tables)), QUALITY_HELD_OUT
    )


def fit_quality_classifier(docs: DataFrame, tables: Tables) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``docs``, excluding the holdout set."""
    return train_quality_model(
        docs,
        read_table(docs.sparkSession, tables, "labels").where(
            f"NOT {QUALITY_HELD_OUT}"
        ),
    )


def toxicity_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's probability of being toxic, its predicted label and its holdout flag."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    model = train_toxicity_model(docs, labels.where(f"NOT {TOXICITY_HELD_OUT}"))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_HELD_OUT)


def secret_scan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with per-rule counts and a digest of the rule matches.

    A rule's span covers the full match, so an assignment runs from the start of the name to the end of the value.
    """
    docs = read_table(spark, tables, "documents")
    scanned = scan_secrets(docs, train_secret_model(bootstrap_findings(docs)))
    counts = (
        expr(
            f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        )
        for rule in RULES
    )
    digest = sha2(
        _format_matches(F.filter("secrets", lambda secret: secret.kind != "model")), 256
    )
    return scanned.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_matches("secrets").alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, tables, "documents"))


def embedding_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each embedding's degree and connected component at a cosine similarity threshold of 0.9."""
    return cluster_embedding_duplicates(read_table(spark, tables, "embeddings"))


def repeated_line_removal(spark: SparkSession, tables: Tables) -> DataFrame:
    """Remove three-line spans seen earlier in the corpus, and return each cleaned text with its removed line count."""
    return remove_repeated_lines(
        read_table(spark, tables, "documents").select("doc_id", "text")
    )


TEXTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT *, line || chr(10) || lead(line) OVER doc || chr(10) || lead(line, 2) OVER doc AS passage
    FROM lines WINDOW doc AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT *, coalesce(regexp_matches(passage, '\S'), false)
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1 AS is_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS removed FROM repeats
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
        count(*) FILTER (removed) AS removed_lines
    FROM marked GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed_lines, 0) AS removed_lines FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def source_mixture(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resample the corpus to the target weights, preserving its size and sampling each document at most twice."""
    sampled = mix_sources(
        with_domain(read_table(spark, tables, "documents")),
        Mixture(TARGET_WEIGHTS, max_epochs=2),
    )
    return sampled.select(
        "doc_id", "domain", "lang", "source", "tokens", "epoch", "rank"
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Set each document's ``domain`` from its ``source``."""
    domain = lit("web")
    for name, sources in CURATED_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def retrieval_packing(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pack the corpus into 1024-token sequences, and return each chunk with a checksum of its packed token ids."""
    chunks = pack_by_retrieval(read_table(spark, tables, "documents")).selectExpr(
        "*", "inline(pieces)"
    )
    checksum = (
        "crc32(substring(token_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32"
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def shuffled_shards(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the corpus as 40 shuffled shards with equal row counts, and return a manifest of the records read back."""
    written = write_shuffled_shards(
        read_table(spark, tables, "documents"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    content = coalesce("text", lit("")).cast("binary")
    return written.select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _select_predictions(scored: DataFrame, holdout_predicate: str) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", expr(holdout_predicate).alias("held_out"), "score", predicted
    )


def _format_matches(secrets: Column | str) -> Column:
    """Join full-match spans with commas, sorted by start and then by kind (``RULES`` order, with ``model`` last)."""
    kinds = lit([*(rule.kind for rule in RULES), "model"])

    def build_sort_key(secret: Column) -> Column:
        span = concat_ws(":", secret.kind, secret.match_start, secret.end).alias("span")
        return struct(
            secret.match_start, array_position(kinds, secret.kind), secret.end, span
        )

    return array_join(sort_array(transform(secrets, build_sort_key))["span"], ",")
