"""Jobs that run each corpus operator on the tables in a directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from panelcast.llm.divergence import source_divergence
from panelcast.llm.exact_dedup import find_exact_duplicates
from panelcast.llm.language import identify_languages, train_language_filters
from panelcast.llm.line_dedup import build_keep_bitmaps, get_deduplicated_texts
from panelcast.llm.mixing import mix_sources, count_sampled_tokens
from panelcast.llm.near_dedup import find_near_duplicates
from panelcast.llm.packing import pack_sequences
from panelcast.llm.quality import evaluate_quality, learn_quality_rules
from panelcast.llm.secret_scan import (
    CANDIDATE_PATTERNS,
    KNOWN_SECRET_PATTERNS,
    scan_secrets,
    train_secret_model,
)
from panelcast.llm.similarity import Similarity
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.term_counts import count_terms
from panelcast.llm.token_counts import PROSE_SECTIONS, count_tokens, prose_sections
from panelcast.llm.tokenizer_files import TokenizerFile
from panelcast.llm.toxicity import score_toxicity, train_chain
from panelcast.llm.warc import index_archives, read_records, write_archives
from panelcast.llm.whitening import whiten_embeddings
from panelcast.llm.words import word_count
from panelcast.operators.ranking import rank_within_groups
from panelcast.session import make_scratch_path
from panelcast.sources.outputs import materialise

# Weights assigned round-robin to sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)
# Selects the 20% of documents held out from language identification training.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 = 0"
# Resolved relative to the TOKENIZER_DIR environment variable.
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Scale (steps per unit) and zero point used to quantise embeddings to integers before whitening.
GRID_STEPS, GRID_ZERO = 64, 1_000_000


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the word count as ``size`` for each document."""
    return documents.select("doc_id", "source", word_count("text").alias("size"))


def assign_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``WEIGHT_CYCLE`` in code point order, nulls last."""
    sources = materialise(documents.select("source").distinct())
    weight = get(lit(list(WEIGHT_CYCLE)), (col("place") - 1) % len(WEIGHT_CYCLE))
    ranked_sources = rank_within_groups(sources, [], [asc_nulls_last("source")])
    return ranked_sources.select("source", weight.alias("weight"))


def warc_index(
    spark: SparkSession, paths: str | list[str], output_dir: str
) -> DataFrame:
    """Index existing WARC files and return the record count and stored bytes per record type."""
    by_type = index_archives(spark, paths, output_dir).groupBy("record_type")
    return by_type.agg(
        count("*").alias("records"), F.sum("length").alias("stored_bytes")
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, and read back record metadata."""
    pages = read_corpus_table(spark, input_dir, "pages").withColumnRenamed(
        "html", "payload"
    )
    index = write_archives(pages, output_dir or make_scratch_path(spark, "warc"))
    return read_records(index).drop("url", "payload")


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train language filters on 80% of the documents and predict the language of every document."""
    documents = read_corpus_table(spark, input_dir, "documents")
    filters = train_language_filters(documents.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    predictions = identify_languages(documents, filters)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for spam (labelled as low quality), then for toxicity."""
    documents = read_corpus_table(spark, input_dir, "documents")
    labels = read_corpus_table(spark, input_dir, "labels").withColumn(
        "spam", 1 - col("quality")
    )
    scored = score_toxicity(
        documents, train_chain(documents, labels, ["spam", "toxic"])
    )
    return scored.select("doc_id", "toxic", "toxic_score", "spam", "spam_score")


def sequence_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words."""
    return pack_sequences(
        compute_document_sizes(read_corpus_table(spark, input_dir, "documents"))
    )


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix sources to 150% of the corpus word count, sampling each document at most twice."""
    documents = read_corpus_table(spark, input_dir, "documents")
    sampled = count_sampled_tokens(
        mix_sources(compute_document_sizes(documents), assign_cyclic_weights(documents))
    )
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_secret_report(documents: DataFrame, findings: DataFrame | None) -> DataFrame:
    """Train a model on reviewed findings and report the secret spans in each document.

    The counts and ``base_sha256`` cover only the fixed patterns, so they are model-independent.
    If ``findings`` is None, only those patterns are applied. A span covers the full pattern match,
    so an assignment's span starts at the variable name. Spans are sorted by start, then by kind.
    """
    model = None if findings is None else train_secret_model(findings)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        rank = array_position(
            lit([*KNOWN_SECRET_PATTERNS, *CANDIDATE_PATTERNS]), span["kind"]
        )
        text = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"].alias("start"), rank.alias("rank"), text.alias("text")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["text"], ",")

    return scan_secrets(documents, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
    )


def secret_scan(
    spark: SparkSession, input_dir: str, patterns_only: bool = False
) -> DataFrame:
    """Report each document's secrets, training on reviewed findings unless ``patterns_only``."""
    documents = read_corpus_table(spark, input_dir, "documents")
    findings = (
        None if patterns_only else read_corpus_table(spark, input_dir, "findings")
    )
    return build_secret_report(documents, findings)


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn rejection rules from the quality labels and apply them to every document."""
    documents = read_corpus_table(spark, input_dir, "documents")
    rules = learn_quality_rules(
        documents, read_corpus_table(spark, input_dir, "labels")
    )
    return evaluate_quality(documents, rules)


def near_dedup(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicates, by default at 85% Jaccard similarity of three-word shingles."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return find_near_duplicates(documents, Similarity(shingle_words, percent))


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per document, in total and for its first sentence, body and last line."""
    tokenizer_file = TokenizerFile.read(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    documents = read_corpus_table(spark, input_dir, "documents")
    section_exprs = (
        f"bigint(section_tokens.{name}) AS {name}_tokens" for name in PROSE_SECTIONS
    )
    counts = count_tokens(documents, prose_sections("text"), tokenizer_file)
    return counts.selectExpr("doc_id", "n_tokens", *section_exprs, "n_crossing")


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return find_exact_duplicates(documents).withColumnRenamed("digest", "text_sha256")


def line_dedup(
    spark: SparkSession, input_dir: str, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop long, frequently duplicated lines from all but the last document and hash the result."""
    documents = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    deduplicated = get_deduplicated_texts(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_audit(
    spark: SparkSession, input_dir: str, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compute the divergence between sources per language and their most distinctive terms."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return source_divergence(count_terms(documents, min_documents), top_terms=top_terms)


def embedding_whitening(
    spark: SparkSession, input_dir: str, components: int = 32
) -> DataFrame:
    """Quantise and whiten the embeddings, returning one row per vector and component.

    ``deviation`` is the squared distance from the mean times ``n`` squared. It is exact, or null on
    bigint overflow. A zero-variance component has ``explained`` 0 and a null ``whitened``.
    Vectors that are excluded from the fit or have a value outside the quantisation range are
    omitted.
    """
    scaled_expr = f"{GRID_STEPS} * entry"
    quantise_expr = f"entry -> if(abs({scaled_expr}) < 9E18, floor({scaled_expr}) + {GRID_ZERO}, NULL)"
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    quantised = embeddings.selectExpr(
        "vec_id", f"transform(embedding, {quantise_expr}) AS embedding"
    )
    whitened, distinct_vectors, model, identity_error = whiten_embeddings(
        quantised, components
    )

    exploded = distinct_vectors.select(
        "weight", posexplode("embedding").alias("dimension", "x")
    )
    exact_sum = expr("try_cast(sum(CAST(x AS decimal(19, 0)) * weight) AS bigint)")
    totals = sorted(
        exploded.groupBy("dimension").agg(F.sum("weight"), exact_sum).collect()
    )
    n = lit(totals[0][1] if totals else 0).cast("bigint")
    sums = lit([row[2] for row in totals]).cast("array<bigint>")
    centred = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(n, x), s)
    )
    squares = transform(centred, lambda x: try_multiply(x, x))
    deviation = aggregate(squares, lit(0).cast("bigint"), try_add)

    with_deviation = whitened.filter("whitened IS NOT NULL").withColumn(
        "deviation", deviation
    )
    component_ids = sequence(lit(1), lit(min(components, len(totals))))
    index = col("component") - 1
    explained = lit(model.explained.tolist()).cast("array<double>")
    return with_deviation.withColumn("component", explode(component_ids)).select(
        "vec_id",
        "component",
        n.alias("n"),
        "deviation",
        get("whitened", index).alias("whitened"),
        coalesce(get(explained, index), lit(0.0)).alias("explained"),
        lit(identity_error).alias("identity_error"),
    )
