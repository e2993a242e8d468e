"""Jobs that apply one operator to a whole table in a data directory and return a compact report.

The tables are ``documents (doc_id, text, lang)``, ``labels (doc_id, quality, toxic)``, ``embeddings (vec_id,
embedding, label)``, ``pages (page_id, url, html)`` and ``conversations (conv_id, turn, role, text)``, each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from halfstar.functions.literals import named
from halfstar.llm import bpe, warc
from halfstar.llm.conversations import plan_repairs, repaired_turns
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.histogram_packing import WINDOW, split_into_windows, pack_by_histogram
from halfstar.llm.language import LanguageModel
from halfstar.llm.packing import PLACEMENT_COLUMNS, split_into_pieces, pack_pieces
from halfstar.llm.pii import RECOGNIZERS, find_personal_data
from halfstar.llm.quality import QualityModel
from halfstar.llm.search import top_k
from halfstar.llm.text_dedup import SimilarityConfig, near_duplicate_texts
from halfstar.llm.toxicity import ToxicityModel
from halfstar.llm.vector_dedup import near_duplicate_vectors
from halfstar.llm.vocabulary import Vocabulary
from halfstar.runtime.scratch import frees_scratch, new_scratch_path
from halfstar.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
N_TOXICITY_CATEGORIES = 4
# Hold out a fixed third of the documents from training, so that a model's accuracy can be measured from its report.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_training_documents(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", label_column)
    return documents.join(labels, "doc_id").where(f"NOT ({HOLDOUT_CONDITION})")


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a classifier for ``labels.quality`` on the training split."""
    return QualityModel.fit(_read_training_documents(spark, data_dir, "quality"))


def fit_toxicity_model(
    spark: SparkSession, data_dir: str, n_kinds: int = N_TOXICITY_CATEGORIES
) -> ToxicityModel:
    """Discover up to ``n_kinds`` toxicity categories, then fit ``labels.toxic``, both on the training split."""
    return ToxicityModel.fit(
        _read_training_documents(spark, data_dir, "toxic"), ["toxic"], n_kinds
    )


@frees_scratch
def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives under ``output``, then read them back and report each page's record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) describe the full payload, even for revisit records.
    """
    archive_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    digests = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha1(payload)",
    }
    records = warc.read_archives(spark, archive_dir).select(
        "record_id", "record_type", "refers_to", *named(**digests)
    )
    return warc.resolve_revisits(records, tuple(digests)).select(
        warc.page_id("record_id").alias("page_id"),
        *digests,
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
    )


def text_duplicates(
    spark: SparkSession, data_dir: str, n_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicate_texts(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(n_words, threshold),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether deduplication keeps it."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the ``lang`` labels of the training split."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", expr(HOLDOUT_CONDITION)
    )
    model = LanguageModel.fit(documents.where("NOT held_out"))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the prediction at a threshold of 0.5."""
    scored = fit_quality_model(spark, data_dir).classify(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, n_kinds: int = N_TOXICITY_CATEGORIES
) -> DataFrame:
    """Return each document's ``is_toxic`` flag with its overall and per-category toxicity probabilities.

    Categories are discovered from the toxic training texts. For a toxic document, ``kind`` holds the most likely
    category and its keywords.
    """
    model = fit_toxicity_model(spark, data_dir, n_kinds)
    scored = model.classify(read_corpus_table(spark, data_dir, "documents"))
    *kind_scores, overall = (col(f"{category}_score") for category in model.categories)
    labels = lit(
        [
            f"{category}: {keywords}"
            for category, keywords in zip(model.categories, model.cues, strict=True)
        ]
    )
    scores = array(*kind_scores).cast("array<double>")
    kind = when(
        col("is_toxic"),
        get(labels, (array_position(scores, array_max(scores)) - 1).cast("int")),
    )
    return scored.select(
        "doc_id",
        "is_toxic",
        overall,
        kind.alias("kind"),
        *kind_scores,
        *named(held_out=HOLDOUT_CONDITION),
    )


@frees_scratch
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of its ids."""
    vocabulary = Vocabulary.from_tokenizer_file(
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", *PLACEMENT_COLUMNS
    )


@frees_scratch
def packed_windows(
    spark: SparkSession,
    data_dir: str,
    capacity: int = WINDOW,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents, splitting them anywhere to fill sequences, and return each piece's position and ids checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    pieces = split_into_windows(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, capacity
    )
    # Full windows are never split again, so shuffle only their checksums instead of their ids.
    pieces = pieces.withColumns(
        {"checksum": crc32("ids"), "ids": expr(f"if(length < {capacity}, ids, NULL)")}
    )
    checksum = "coalesce(crc32(ids), checksum) AS ids_crc32"
    packed = pack_by_histogram(pieces, capacity)
    return packed.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


@frees_scratch
def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repaired_turns(
        plan_repairs(read_corpus_table(spark, data_dir, "conversations"))
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all vectors, for each vector whose id is a multiple of ``anchor_step``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings.where(col("vec_id") % anchor_step == 0), embeddings
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product, for each vector whose id is a multiple of ``query_step``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_k(embeddings.where(col("vec_id") % query_step == 0), embeddings, k)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the primary kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    primary_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if not recognizer.supplementary
    ]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in primary_kinds
        ),
        sha2(format_spans(filter_spans(*primary_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


JOBS = (
    archive_pages,
    text_duplicates,
    embedding_duplicates,
    document_languages,
    quality_scores,
    toxicity_scores,
    packed_pieces,
    packed_windows,
    repaired_conversations,
    hard_negatives,
    nearest_embeddings,
    token_digests,
    personal_data_report,
)
