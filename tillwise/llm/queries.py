"""Queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.alignment import TokenizerPair, align_tokens, with_link_support
from tillwise.llm.documents import doc_id
from tillwise.llm.line_dedup import (
    DEFAULT_LINE_DEDUP_CONFIG,
    LineDedupConfig,
    find_repeats,
)
from tillwise.llm.mixing import DEFAULT_MIX_CONFIG, MixConfig, plan_mix
from tillwise.llm.packing import DEFAULT_PACKING_CONFIG, PackingConfig, pack_documents
from tillwise.llm.periodic_runs import DEFAULT_RUN_LIMITS, RunLimits, find_runs
from tillwise.llm.permutation_index import (
    DEFAULT_INDEX_CONFIG,
    IndexConfig,
    find_nearest_neighbours,
)
from tillwise.llm.repetition import (
    DEFAULT_LIMITS,
    RepetitionLimits,
    evaluate_repetition,
)
from tillwise.llm.secret_scan import BASE_RULES, scan_history
from tillwise.llm.simhash import (
    DEFAULT_SIMHASH_CONFIG,
    SimHashConfig,
    group_near_duplicates,
)
from tillwise.llm.templates import (
    DEFAULT_INFERENCE_CONFIG,
    TemplateInferenceConfig,
    infer_templates,
    extract_main_text,
)
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.token_files import (
    DEFAULT_LAYOUT,
    FileLayout,
    read_documents,
    write_token_files,
)
from tillwise.llm.tokenizer import ID_TYPE, TokenizerFile
from tillwise.llm.toxicity import (
    DEFAULT_TOXICITY_TRAINING_CONFIG,
    ToxicityModel,
    ToxicityTrainingConfig,
)
from tillwise.sources.storage import Location, join_path, resolve_output_folder
from tillwise.sources.tables import Source, read_table, write_table

__all__ = [
    "repetition_quality",
    "arrow_token_files",
    "permutation_neighbours",
    "simhash_groups",
    "repeated_passages",
    "sentence_toxicity",
    "packed_sequences",
    "source_mix",
    "cached_token_counts",
    "page_main_text",
    "ledger_secret_scan",
    "periodic_runs",
    "tokenizer_alignment",
]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_OTHER_TOKENIZER = "piece_bpe_32k.model"
N_FOLDS, HELD_OUT_FOLD = 4, 2


def repetition_quality(
    spark: SparkSession, source: Source, limits: RepetitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filter."""
    metrics = evaluate_repetition(read_table(spark, source, "documents"), limits)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *leading_cols, *(name for name in metrics.columns if name not in leading_cols)
    )


def arrow_token_files(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
    layout: FileLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write token ids to Arrow files, then read back each document's location, token count and checksum."""
    output_path = join_path(
        resolve_output_folder(spark, output_dir, "arrow_token_files"), "token_files"
    )
    write_token_files(
        read_table(spark, source, "documents"),
        TokenizerFile.read(tokenizer),
        output_path,
        layout,
    )
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return (
        read_documents(spark, output_path)
        .withColumns({"n_tokens": n_tokens, "ids_crc32": F.crc32("ids")})
        .drop("ids")
    )


def permutation_neighbours(
    spark: SparkSession,
    source: Source,
    n_neighbours: int = 5,
    query_every: int = 50,
    settings: IndexConfig = DEFAULT_INDEX_CONFIG,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return find_nearest_neighbours(embeddings, queries, n_neighbours, settings)


def simhash_groups(
    spark: SparkSession, source: Source, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, source, "documents"), simhash)


def repeated_passages(
    spark: SparkSession,
    source: Source,
    repeats: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG,
) -> DataFrame:
    """Deduplicate lines and passages across the corpus, keeping first occurrences and reporting the removed spans."""
    return find_repeats(read_table(spark, source, "documents"), repeats)


def sentence_toxicity(
    spark: SparkSession,
    source: Source,
    threshold: float = 0.3,
    training: ToxicityTrainingConfig = DEFAULT_TOXICITY_TRAINING_CONFIG,
) -> DataFrame:
    """Train a toxicity model with one of four folds held out, then score all documents and locate toxic sentences."""
    docs = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = ToxicityModel.fit(
        docs, read_table(spark, source, "labels").filter(~is_held_out), training
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return model.score(docs, threshold).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending_sentences",
    )


def packed_sequences(
    spark: SparkSession,
    source: Source,
    tokenizer: str = DEFAULT_TOKENIZER,
    with_ids: bool = False,
    packing: PackingConfig = DEFAULT_PACKING_CONFIG,
) -> DataFrame:
    """Pack documents into training sequences and return each segment's position and token id checksum."""
    segments = pack_documents(
        read_table(spark, source, "documents"), TokenizerFile.read(tokenizer), packing
    )
    position_cols = ("doc_tokens", "sequence_id", "offset", "sequence_tokens")
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *position_cols,
        *["ids"] * with_ids,
    )


def source_mix(
    spark: SparkSession, source: Source, mixture: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Mix sources according to their weights and return the number of words taken from each document."""
    documents = plan_mix(read_table(spark, source, "documents"), mixture).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def cached_token_counts(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
    token_limit: int = 512,
) -> DataFrame:
    """Count the tokens in each document. Later runs with the same output directory tokenize only new texts."""
    output_path = resolve_output_folder(spark, output_dir, "cached_token_counts")
    counts = count_tokens(
        read_table(spark, source, "documents"),
        TokenizerFile.read(tokenizer),
        output_path,
    )
    over_limit = (F.col("n_tokens") > token_limit).alias("over_limit")
    return write_table(
        counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "from_cache"),
        output_path,
        "token_counts",
    )


def page_main_text(
    spark: SparkSession,
    source: Source,
    deduction: TemplateInferenceConfig = DEFAULT_INFERENCE_CONFIG,
) -> DataFrame:
    """Infer each host's page template and extract the main text of every page."""
    pages = read_table(spark, source, "pages")
    texts = extract_main_text(pages, infer_templates(pages, deduction))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def ledger_secret_scan(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Scan every document for secrets. Later runs with the same output directory scan only new content."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    docs = read_table(spark, source, "documents").select(doc_id(), "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_history(
        docs, resolve_output_folder(spark, output_dir, "ledger_secret_scan")
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def periodic_runs(
    spark: SparkSession, source: Source, limits: RunLimits = DEFAULT_RUN_LIMITS
) -> DataFrame:
    """Find the periodic runs in each document and return its text with every run collapsed to a single period."""
    return find_runs(read_table(spark, source, "documents"), limits)


def summarise_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarise each ``find_runs`` row as its run count, its highest-exponent run, and run and collapsed text hashes.

    A run's exponent is its length divided by its period. On a tie, the first run is used.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return doc_runs.withColumn(
        "strongest", F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_dropped_words",
    )


def tokenizer_alignment(
    spark: SparkSession,
    source: Source,
    tokenizer: str = DEFAULT_TOKENIZER,
    other_tokenizer: str = DEFAULT_OTHER_TOKENIZER,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and measure the corpus frequency of its alignment links."""
    tokenizers = TokenizerPair.of(
        TokenizerFile.read(tokenizer), TokenizerFile.read(other_tokenizer)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read_table(spark, source, "documents"), tokenizers)
    with_support = with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups"), tokenizers
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return with_support.select("doc_id", *count_cols, "groups_sha256", "n_group_links")
