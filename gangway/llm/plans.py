"""Predefined corpus jobs over a directory of tables. Each job takes `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.llm import pieces
from gangway.llm.context_mixing import ContextMixingModel
from gangway.llm.decontamination import split_question_answer, with_matches
from gangway.llm.frames import prepare_text_scan
from gangway.llm.languages import LanguageIdentifier
from gangway.llm.licenses import UNKNOWN, LicenseScanner, get_confirmed_families
from gangway.llm.near_duplicates import find_near_duplicate_groups
from gangway.llm.neighbours import GraphIndex
from gangway.llm.piece_model import PieceModel, load_piece_model
from gangway.llm.quality import QualityModel
from gangway.llm.unigrams import UnigramModel
from gangway.sources.tables import read_table

# Grade of a document that is neither low quality nor toxic. Each of those labels subtracts one.
TOP_QUALITY_GRADE = 2


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify(
        _load_documents(spark, data_dir), load_piece_model(model_path)
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and list the matches."""
    matched = with_matches(
        _load_documents(spark, data_dir), load_benchmark_items(spark, data_dir)
    )
    return matched.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), count=20)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _load_documents(spark, data_dir)
    is_held_out = _id_modulo(4) == 2
    prediction = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("own")
    ).select(
        "doc_id",
        "held_out",
        F.col("own.lang").alias("lang_pred"),
        "own.score",
        "own.match_length",
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and unigram models.

    Both models are trained on the same 90% of the documents.
    """
    docs = _load_documents(spark, data_dir)
    is_held_out = _id_modulo(10) == 0
    train_docs = docs.filter(~is_held_out)
    mixing_model = ContextMixingModel.fit(train_docs)
    unigram_model = UnigramModel.fit(train_docs)
    # Join only the scores, not the texts. The text hash distinguishes documents that share an id.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    unigram_scores = unigram_model.score(docs, join_key).dropDuplicates(["key"])
    scored = mixing_model.score(docs, "doc_id", join_key).join(unigram_scores, "key")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and its probability of having the top grade.

    A document is marked `kept` if that probability is at least 0.5.
    """
    docs = _load_documents(spark, data_dir)
    graded = docs.select("doc_id", predict_quality(docs, data_dir).alias("own"))
    return graded.select("doc_id", "own.*", is_high_quality(F.col("own")).alias("kept"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, the most likely one, and the findings."""
    docs = _load_documents(spark, data_dir)
    scanned = docs.select(
        "doc_id", LicenseScanner.fit(docs).scan("text").alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    scored_families = F.transform(
        confirmed,
        lambda finding: F.struct(finding.probability, finding.family.alias("name")),
    )
    return scanned.select(
        "doc_id",
        F.coalesce(F.array_max(scored_families)["name"], F.lit(UNKNOWN)).alias(
            "license"
        ),
        get_confirmed_families("findings").alias("families"),
        "findings",
    )


def predict_quality(docs: DataFrame, data_dir: str) -> Column:
    """Fit a quality model on the labelled `docs` and return its prediction column.

    A null label does not lower the grade.
    """
    labels = read_table(docs.sparkSession, data_dir, "labels")
    labels = labels.dropna("all", subset=["quality", "toxic"])
    is_low_quality = F.col("quality").eqNullSafe(0)
    is_toxic = F.col("toxic").eqNullSafe(1)
    grade = TOP_QUALITY_GRADE - is_low_quality.cast("int") - is_toxic.cast("int")
    model = QualityModel.fit(docs, labels.select("doc_id", grade.alias("grade")))
    return model.predict("text", min_grade=TOP_QUALITY_GRADE)


def is_high_quality(prediction: Column) -> Column:
    """Check that the tail probability is at least 0.5, defaulting to true if there were no labels."""
    return F.coalesce(prediction.tail_probability >= 0.5, F.lit(True))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_question_answer(read_table(spark, data_dir, "benchmark"))


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_pieces`, `piece_ids` and `round_trip`. Null text counts as zero pieces."""
    encoded = pieces.encode(
        docs.select("doc_id", "text", F.xxhash64("text").alias("digest")), model
    )
    return encoded.select(
        "doc_id",
        F.coalesce(F.array_size("piece_ids"), F.lit(0))
        .cast("bigint")
        .alias("n_pieces"),
        "piece_ids",
        (F.xxhash64(pieces.decode("piece_ids", model)) == F.col("digest")).alias(
            "round_trip"
        ),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_scan(read_table(spark, data_dir, "documents"))


def _id_modulo(modulus: int) -> Column:
    """Return the CRC32 of `doc_id` modulo `modulus`, treating a null id as an empty string."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % modulus
    )
